-- Every bar with its number and all that plain window frames can tell about it.
-- uses: bars
SELECT *,
       row_number() OVER w AS bar,
       close - lag(close) OVER w AS change,
       CASE WHEN bar >= 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma5,
       CASE WHEN bar >= 20 THEN avg(close) OVER w20 END AS ma20,
       CASE WHEN bar >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma50,
       CASE WHEN bar >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS ma200,
       ma20 + 2 * stddev_pop(close) OVER w20 AS bb_upper,
       ma20 - 2 * stddev_pop(close) OVER w20 AS bb_lower,
       CASE WHEN count(volume) OVER w20 = 20 AND sum(volume) OVER w20 > 0
            THEN volume / avg(volume) OVER w20 END AS volume_ratio,
       CASE WHEN count(volume) OVER w20 = 20 THEN avg(close * volume) OVER w20 END AS mean_turnover
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY date),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
