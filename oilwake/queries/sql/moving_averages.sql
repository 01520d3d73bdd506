-- uses: rolling_bars
SELECT ticker, date, ma5, ma20, ma50, ma200 FROM rolling_bars
