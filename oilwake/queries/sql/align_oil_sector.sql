SELECT market, sector, date, index_value, wti, lag(date) OVER w AS previous_date,
       CASE WHEN date - previous_date <= 10 THEN index_value / lag(index_value) OVER w - 1 END
           AS sector_return,
       CASE WHEN date - previous_date <= 10 THEN wti / lag(wti) OVER w - 1 END AS oil_return
FROM sector_indices JOIN raw_oil_prices USING (date)
WHERE source IS DISTINCT FROM 'JPX'
  AND isfinite(index_value) AND index_value > 0 AND isfinite(wti) AND wti > 0
WINDOW w AS (PARTITION BY market, sector ORDER BY date)
