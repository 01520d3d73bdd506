-- uses: bars
WITH latest AS (
    SELECT ticker, max(date) AS last_date
    FROM (
        SELECT ticker, date FROM bars
        UNION ALL
        SELECT ticker, date FROM raw_prices WHERE isfinite(close)
    )
    GROUP BY ticker
)
SELECT ticker, market, index_name, last_date,
       ((SELECT max(last_date) FROM latest) - last_date)::INT AS days_behind
FROM universe LEFT JOIN latest USING (ticker)
WHERE last_date IS NULL OR last_date < (SELECT max(last_date) FROM latest) - 7
