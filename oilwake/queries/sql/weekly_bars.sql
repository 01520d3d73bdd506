-- uses: bars
SELECT ticker, date_trunc('week', date)::DATE AS week_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
       sum(volume)::BIGINT AS volume, count(*)::INT AS bars
FROM bars
GROUP BY ALL
