-- uses: rolling_bars
SELECT ticker, date, close, bb_upper, bb_lower, CASE WHEN close < bb_lower THEN 1 ELSE -1 END AS vote
FROM rolling_bars
WHERE close < bb_lower - 1e-7 OR close > bb_upper + 1e-7
