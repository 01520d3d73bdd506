"""DataFrame-to-DataFrame operators that do not read or write tables.

Most are lazy. Those that reuse an intermediate result checkpoint it, which triggers Spark jobs.

Scalability: windows are partitioned by a daily series (a ticker, sector index or keyword) only
after it is reduced to one row per date, so partition size is bounded by the number of dates
regardless of input skew. Groups that grow with the data, such as all stocks in a market, use
partial aggregation or ``ranking``.
"""
