-- uses: ingest_index_history
SELECT * FROM ingest_index_history
UNION ALL
SELECT * FROM sector_indices ANTI JOIN ingest_index_history USING (date)
WHERE market = 'JP' AND sector = 'Nikkei225'
