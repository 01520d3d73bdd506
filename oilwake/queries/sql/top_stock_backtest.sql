-- uses: bars, bad_prints, technical_score
WITH sound AS (
    SELECT market, date,
           lead(close) OVER (PARTITION BY ticker ORDER BY date) / close - 1 AS change,
           row_number() OVER (PARTITION BY market, date ORDER BY t.technical_score DESC, ticker)
               <= 10 AS held
    FROM bars JOIN technical_score t USING (ticker, date) ANTI JOIN bad_prints USING (ticker, date)
), skipped AS (
    SELECT market, date, defect FROM bad_prints JOIN bars USING (ticker, date)
), days AS (
    SELECT market, date, (count(change) FILTER (held))::INT AS holdings,
           coalesce(avg(change) FILTER (held), 0) AS portfolio_return,
           avg(change) AS market_return, count(defect)::INT AS bad_prints
    FROM (FROM sound UNION ALL BY NAME FROM skipped)
    GROUP BY ALL
    HAVING market_return IS NOT NULL
), levels AS (
    SELECT *, 100 * exp(sum(ln(1 + portfolio_return)) OVER w) AS portfolio_level,
           100 * exp(sum(ln(1 + market_return)) OVER w) AS market_level
    FROM days
    WINDOW w AS (PARTITION BY market ORDER BY date)
)
SELECT *, 1 - portfolio_level
           / greatest(100, max(portfolio_level) OVER (PARTITION BY market ORDER BY date)) AS drawdown
FROM levels
