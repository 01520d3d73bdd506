-- uses: rolling_bars, technical_score
SELECT date, coalesce(u.market, '') AS market, coalesce(u.sector, '') AS sector,
       count(*)::INT AS stocks,
       (count(*) FILTER (change > 0))::INT AS advancing,
       (count(*) FILTER (change < 0))::INT AS declining,
       count(*) FILTER (close - ma200 > 1e-7) / nullif(count(ma200), 0) AS share_above_ma200,
       avg(t.technical_score) AS mean_score
FROM rolling_bars JOIN technical_score t USING (ticker, date) JOIN universe u USING (ticker)
GROUP BY ALL
