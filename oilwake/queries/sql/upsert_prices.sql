-- uses: ingest_prices
SELECT b.*, CASE WHEN s.ticker IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM ingest_prices b LEFT JOIN raw_prices s ON s.ticker = b.ticker AND s.date = b.date
UNION ALL
SELECT *, 'kept' FROM raw_prices ANTI JOIN ingest_prices USING (ticker, date)
