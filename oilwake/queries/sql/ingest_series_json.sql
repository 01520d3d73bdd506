WITH responses AS (
    SELECT payload_id, source,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.observations[*]') END AS items
    FROM payloads
    WHERE kind = 'series_json' AND status < 400
), items AS (
    SELECT payload_id, source, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM responses
), read AS (
    SELECT payload_id, position::INT AS position, source AS series_id,
           try_cast(regexp_extract(item ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           try_cast(
               regexp_extract(item ->> 'value', '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
               AS DOUBLE
           ) AS number
    FROM items
)
SELECT * EXCLUDE (number), CASE WHEN isfinite(number) THEN number END AS value
FROM read
WHERE date IS NOT NULL
