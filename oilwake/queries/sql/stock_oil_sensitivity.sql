-- uses: bars
WITH pairs AS (
    SELECT ticker, date, close / lag(close) OVER w - 1 AS y, wti / lag(wti) OVER w - 1 AS x
    FROM bars JOIN raw_oil_prices USING (date)
    WHERE close > 0 AND isfinite(wti) AND wti > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY date - lag(date) OVER w <= 10
)
SELECT ticker, event, count(*)::INT AS pairs,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END
           AS correlation,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM pairs JOIN event_windows ON date BETWEEN start_date AND end_date
GROUP BY ALL
