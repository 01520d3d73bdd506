-- uses: smoothed_bars
SELECT ticker, date, rsi14 FROM smoothed_bars
