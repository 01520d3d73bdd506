-- uses: rolling_bars, series_returns
SELECT ticker, date, volume, volume_ratio, daily_return
FROM rolling_bars JOIN series_returns USING (ticker, date)
WHERE volume_ratio >= 2
