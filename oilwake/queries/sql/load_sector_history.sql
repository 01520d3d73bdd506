-- uses: ingest_index_csv
SELECT * FROM ingest_index_csv
UNION ALL
SELECT * FROM sector_indices ANTI JOIN ingest_index_csv USING (market, sector, date)
