-- Every cell of every wide download that has a valid date, beside its header entry.
WITH records AS (
    SELECT frame_id, fetched_at, tickers, header,
           unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM price_frames
), cells AS (
    SELECT * EXCLUDE (header), unnest(header) AS entry, generate_subscripts(header, 1) AS place,
           list_count(list_transform(header, lambda h: h.level1)) > 0 AS two_level
    FROM records
)
SELECT frame_id, fetched_at, tickers, record_number, place, two_level, entry.level0, entry.level1,
       try_cast(left(record.stamp, 10) AS DATE) AS date, record.cells[place] AS cell
FROM cells
WHERE regexp_full_match(left(record.stamp, 10), '\d{4}-\d\d-\d\d')
  AND date < (fetched_at AT TIME ZONE 'UTC')::DATE
