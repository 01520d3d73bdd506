-- uses: sector_sensitivity
SELECT u.ticker, u.market, u.name, u.sector, max(abs(correlation)) AS max_abs_correlation
FROM universe u
LEFT JOIN sector_map m ON m.market = u.market AND m.sector = u.sector
JOIN sector_sensitivity s ON s.market = u.market AND s.sector = coalesce(m.index_sector, u.sector)
GROUP BY ALL
HAVING max_abs_correlation >= 0.3
