-- uses: rolling_bars
SELECT ticker, date, volume, volume_ratio FROM rolling_bars
