-- uses: bars, prices_wide_to_long, oil_full_outer_join, ingest_index_history
WITH closes AS (
    SELECT ticker, date, close
    FROM (
        SELECT ticker, date, close, fetched_at, NULL AS frame_id FROM bars
        UNION ALL
        SELECT ticker, date, close, fetched_at, frame_id
        FROM prices_wide_to_long JOIN price_frames USING (frame_id)
    )
    WHERE ticker IN (
        SELECT ticker FROM universe JOIN sector_map USING (market, sector)
        WHERE index_sector = 'fuel_extraction'
    )
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, frame_id DESC NULLS LAST
    ) = 1
), incoming (table_name, series, date, value) AS (
    SELECT 'raw_prices', ticker, date, close FROM closes WHERE date < DATE '2025-12-23'
    UNION ALL
    SELECT 'raw_oil_prices', unnest(['wti', 'brent']), date, unnest([wti, brent])
    FROM oil_full_outer_join WHERE date <= DATE '2025-12-23'
    UNION ALL
    SELECT 'sector_indices', sector, date, index_value
    FROM ingest_index_history WHERE date < DATE '2025-12-23'
), held (table_name, series, date, value) AS (
    SELECT 'raw_prices', ticker, date, close FROM raw_prices
    UNION ALL
    SELECT 'raw_oil_prices', unnest(['wti', 'brent']), date, unnest([wti, brent])
    FROM raw_oil_prices
    UNION ALL
    SELECT 'sector_indices', sector, date, index_value
    FROM sector_indices WHERE market = 'JP' AND sector = 'Nikkei225'
)
SELECT table_name, series, date, if(i.date IS NULL, h.value, i.value) AS value,
       CASE WHEN i.date IS NULL THEN 'kept' WHEN h.date IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM (FROM incoming WHERE date >= DATE '2025-03-03') i
FULL JOIN held h USING (table_name, series, date)
