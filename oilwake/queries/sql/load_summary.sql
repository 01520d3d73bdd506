-- uses: landed_bars
SELECT fetch_date, count(DISTINCT fetch_id) AS downloads, count(*) AS landed_rows,
       count(DISTINCT (ticker, date)) FILTER (loadable) AS loaded_rows,
       count(DISTINCT ticker) FILTER (loadable) AS tickers,
       min(date) FILTER (loadable) AS first_date, max(date) FILTER (loadable) AS last_date
FROM landed_bars
GROUP BY fetch_date
