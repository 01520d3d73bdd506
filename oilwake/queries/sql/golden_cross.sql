-- uses: rolling_bars
SELECT ticker, date, close, ma50, ma200
FROM rolling_bars
QUALIFY ma50 - ma200 > 1e-7 AND lag(ma50 - ma200) OVER (PARTITION BY ticker ORDER BY date) <= 1e-7
