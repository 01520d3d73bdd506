-- uses: align_oil_sector
SELECT event, market, sector, date, (date - start_date)::INT AS event_day,
       100 * index_value / first_value(index_value) OVER w AS sector_level,
       100 * wti / first_value(wti) OVER w AS oil_level
FROM align_oil_sector JOIN event_windows ON date BETWEEN start_date AND end_date
WINDOW w AS (PARTITION BY event, market, sector ORDER BY date)
