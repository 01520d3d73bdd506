-- uses: rolling_bars
SELECT ticker, market, date, close, volume, mean_turnover
FROM rolling_bars
WHERE round(mean_turnover, 4) >= CASE market WHEN 'JP' THEN 50000000 ELSE 1000000 END
