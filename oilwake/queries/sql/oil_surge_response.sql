-- uses: sector_pairs
SELECT market, sector,
       CASE WHEN round(x, 9) >= 0.03 THEN 'surge' WHEN round(x, 9) <= -0.03 THEN 'slump'
            ELSE 'calm' END AS regime,
       count(*)::INT AS pairs, avg(x) AS mean_oil_return, avg(y) AS mean_sector_return,
       median(y) AS median_sector_return, avg((y > 0)::INT) AS share_up
FROM sector_pairs
GROUP BY ALL
