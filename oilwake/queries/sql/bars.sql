-- The newest loadable version of each ticker and date.
-- uses: landed_bars
SELECT ticker, market, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       close,
       try_cast(trunc(volume) AS BIGINT) AS volume,
       fetched_at
FROM landed_bars
WHERE loadable
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC, bar_time DESC
) = 1
