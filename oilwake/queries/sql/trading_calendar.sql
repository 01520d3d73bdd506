-- uses: bars
SELECT market, date, count(*) AS tickers, row_number() OVER w::INT AS session,
       lag(date) OVER w AS previous_session, lead(date) OVER w AS next_session
FROM bars
GROUP BY market, date
WINDOW w AS (PARTITION BY market ORDER BY date)
