-- uses: smoothed_bars
SELECT ticker, date, macd, macd_signal FROM smoothed_bars
