-- uses: bars
SELECT ticker, date, close, lag(date) OVER w AS previous_date,
       CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN close / lag(close) OVER w - 1 END
           AS daily_return
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY date)
