-- uses: technical_score, forward_returns
WITH outcomes AS (
    SELECT date, market, t.technical_score AS x, round(forward_return, 12) AS y
    FROM technical_score t JOIN forward_returns USING (ticker, date)
    WHERE horizon = 5
), ranked AS (
    SELECT date, market,
           rank() OVER (PARTITION BY date, market ORDER BY x)
               + (count(*) OVER (PARTITION BY date, market, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY date, market ORDER BY y)
               + (count(*) OVER (PARTITION BY date, market, y) - 1) / 2 AS y_rank
    FROM outcomes
)
SELECT date, market, count(*)::INT AS stocks,
       CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
            THEN corr(x_rank, y_rank) END AS rank_correlation
FROM ranked
GROUP BY date, market
HAVING count(*) >= 3
