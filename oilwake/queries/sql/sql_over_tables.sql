WITH trading AS (
    SELECT coalesce(p.market, '') AS market, coalesce(u.sector, '') AS sector,
           date_trunc('month', date)::DATE AS month,
           count(*) AS bars, count(DISTINCT ticker) AS tickers, sum(close * volume) AS turnover
    FROM raw_prices p LEFT JOIN universe u USING (ticker)
    WHERE isfinite(close)
    GROUP BY ALL
)
SELECT *, (
    SELECT avg(wti) FROM raw_oil_prices WHERE isfinite(wti) AND date_trunc('month', date) = month
) AS mean_wti
FROM trading
