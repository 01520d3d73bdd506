-- uses: landed_bars
WITH versions AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id, bar_time)
        AS old_close
    FROM landed_bars
    WHERE loadable
)
SELECT ticker, date,
       row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id, bar_time)::INT
           AS revision,
       fetch_id, fetched_at, old_close, close AS new_close, close / nullif(old_close, 0) AS factor
FROM versions
WHERE close <> old_close
