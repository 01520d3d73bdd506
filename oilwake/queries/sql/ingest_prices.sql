-- uses: bars
SELECT * EXCLUDE (fetched_at) FROM bars
