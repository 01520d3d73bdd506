WITH lines AS (
    SELECT * EXCLUDE (body, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT *, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines
        FROM payloads
        WHERE kind = 'index_csv' AND status < 400 AND market IS NOT NULL AND sector IS NOT NULL
    )
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1), lambda f: trim(f, '" ')
    ) AS fields
    FROM lines
), picked AS (
    SELECT l.*,
           l.fields[list_position(list_transform(h.fields, lambda f: lower(f)), 'date')] AS day,
           l.fields[list_position(list_transform(h.fields, lambda f: lower(f)), 'close')] AS close
    FROM split l JOIN split h ON h.payload_id = l.payload_id AND h.number = 1 AND l.number > 1
)
SELECT try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) AS date, market, sector,
       try_cast(regexp_extract(close, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS index_value,
       source
FROM picked
WHERE date >= DATE '1970-01-01' AND isfinite(index_value)
QUALIFY row_number() OVER (
    PARTITION BY market, sector, date ORDER BY fetched_at DESC, payload_id DESC, number
) = 1
