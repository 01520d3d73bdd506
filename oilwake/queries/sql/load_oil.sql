-- uses: oil_full_outer_join
SELECT * FROM oil_full_outer_join
UNION ALL
SELECT * FROM raw_oil_prices ANTI JOIN oil_full_outer_join USING (date)
ORDER BY date
