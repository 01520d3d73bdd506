-- uses: rolling_bars
SELECT ticker, date, bb_upper, bb_lower FROM rolling_bars
