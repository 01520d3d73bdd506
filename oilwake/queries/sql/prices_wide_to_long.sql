-- uses: frame_cells
WITH labelled AS (
    SELECT frame_id, record_number, date,
           CASE WHEN two_level THEN level0 ELSE tickers[1] END AS ticker,
           lower(CASE WHEN two_level THEN level1 ELSE level0 END) AS field,
           CASE WHEN isfinite(cell) THEN cell END AS value
    FROM frame_cells
    WHERE tickers IS DISTINCT FROM ['^N225'] AND list_contains(tickers, ticker)
      AND date >= DATE '1990-01-01'
    QUALIFY row_number() OVER (PARTITION BY frame_id, record_number, ticker, field ORDER BY place) = 1
), records AS (
    SELECT frame_id, ticker, record_number, date,
           max(value) FILTER (field = 'open') AS open,
           max(value) FILTER (field = 'high') AS high,
           max(value) FILTER (field = 'low') AS low,
           max(value) FILTER (field = 'close') AS close,
           try_cast(trunc(max(value) FILTER (field = 'volume')) AS BIGINT) AS volume
    FROM labelled
    GROUP BY ALL
)
SELECT frame_id, ticker, CASE WHEN ends_with(ticker, '.T') THEN 'JP' ELSE 'US' END AS market,
       date, open, high, low, close, volume
FROM records
WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY frame_id, ticker, date ORDER BY record_number) = 1
