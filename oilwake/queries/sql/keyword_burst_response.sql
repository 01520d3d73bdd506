-- uses: keyword_bursts, sector_pairs
SELECT keyword, market, sector, count(*)::INT AS days,
       avg(y) AS mean_sector_return, avg(x) AS mean_oil_return, avg((y > 0)::DOUBLE) AS share_up
FROM (
    SELECT DISTINCT keyword, p.*
    FROM keyword_bursts b JOIN sector_pairs p ON p.previous_date <= b.date AND b.date < p.date
    WHERE is_burst
)
GROUP BY ALL
