-- uses: frame_cells
WITH closes AS (
    SELECT * FROM frame_cells
    WHERE tickers = ['^N225'] AND lower(level0) = 'close' AND date >= DATE '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY frame_id, record_number ORDER BY place) = 1
)
SELECT date, 'JP' AS market, 'Nikkei225' AS sector, cell AS index_value, 'yfinance' AS source
FROM closes
WHERE isfinite(cell)
QUALIFY row_number() OVER (
    PARTITION BY date ORDER BY fetched_at DESC, frame_id DESC, record_number
) = 1
