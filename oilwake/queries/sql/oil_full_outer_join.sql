-- uses: ingest_series_json
WITH prints AS (
    SELECT series_id, date, value
    FROM ingest_series_json JOIN payloads USING (payload_id)
    WHERE date BETWEEN DATE '1970-01-01' AND (fetched_at AT TIME ZONE 'UTC')::DATE
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date ORDER BY fetched_at DESC, payload_id DESC, position
    ) = 1
)
SELECT date, wti, brent
FROM (SELECT date, value AS wti FROM prints WHERE series_id = 'DCOILWTICO')
FULL JOIN (SELECT date, value AS brent FROM prints WHERE series_id = 'DCOILBRENTEU') USING (date)
