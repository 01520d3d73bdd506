-- uses: smoothed_bars
WITH voted AS (
    SELECT ticker, date, rsi14,
           CASE WHEN rsi14 < 30 - 1e-7 THEN 1 WHEN rsi14 > 70 + 1e-7 THEN -1 ELSE 0 END AS vote
    FROM smoothed_bars
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, vote ORDER BY date) AS run
    FROM voted
)
SELECT ticker, date, rsi14, vote,
       row_number() OVER (PARTITION BY ticker, vote, run ORDER BY date)::INT AS streak
FROM runs
WHERE vote <> 0
