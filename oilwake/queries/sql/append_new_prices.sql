-- uses: ingest_prices
SELECT * FROM raw_prices
UNION ALL
SELECT * FROM ingest_prices b
WHERE coalesce(b.date > (SELECT max(s.date) FROM raw_prices s WHERE s.ticker = b.ticker), true)
