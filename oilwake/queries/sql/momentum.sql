-- uses: bars
SELECT ticker, date,
       CASE WHEN close > 0 AND earlier > 0 THEN close / earlier - 1 END AS return_20,
       coalesce(sign(return_20), 0)::INT AS vote
FROM (SELECT *, lag(close, 20) OVER (PARTITION BY ticker ORDER BY date) AS earlier FROM bars)
