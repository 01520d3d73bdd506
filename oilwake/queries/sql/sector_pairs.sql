-- Sector return y and oil return x over the same interval, numbered within each sector.
-- uses: align_oil_sector
SELECT market, sector, date, previous_date, sector_return AS y, oil_return AS x,
       row_number() OVER (PARTITION BY market, sector ORDER BY date) AS pair
FROM align_oil_sector
WHERE oil_return IS NOT NULL
