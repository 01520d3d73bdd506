-- uses: landed_bars, bars
WITH known AS (
    SELECT * FROM landed_bars
    WHERE loadable AND fetched_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC, bar_time DESC
    ) = 1
)
SELECT ticker, date, k.close AS known_close, try_cast(trunc(k.volume) AS BIGINT) AS known_volume,
       k.fetched_at AS known_at, b.close AS latest_close, b.close <> k.close AS restated
FROM known k JOIN bars b USING (ticker, date)
