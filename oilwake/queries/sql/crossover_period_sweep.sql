-- uses: rolling_bars, forward_returns
WITH averages AS (
    SELECT ticker, market, date, unnest([5, 20, 50, 200]) AS period,
           unnest([ma5, ma20, ma50, ma200]) AS average
    FROM rolling_bars
), crosses AS (
    SELECT ticker, f.market, date, f.period AS fast, s.period AS slow, f.average - s.average AS gap
    FROM averages f JOIN averages s USING (ticker, date)
    WHERE f.period < s.period
    QUALIFY gap > 1e-7 AND lag(gap) OVER (PARTITION BY ticker, fast, slow ORDER BY date) <= 1e-7
)
SELECT c.market, fast, slow, count(*) AS crosses, count(forward_return) AS evaluated,
       avg(forward_return) AS mean_return, avg((forward_return > 0)::INT) AS share_up
FROM crosses c LEFT JOIN (SELECT * FROM forward_returns WHERE horizon = 20) USING (ticker, date)
GROUP BY ALL
