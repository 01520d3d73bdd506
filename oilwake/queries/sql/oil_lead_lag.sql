-- uses: sector_pairs
SELECT s.market, s.sector, shift::INT AS shift, count(*)::INT AS matches,
       CASE WHEN min(o.x) < max(o.x) AND min(s.y) < max(s.y) THEN corr(s.y, o.x) END AS correlation
FROM (SELECT *, unnest(range(-5, 6)) AS shift FROM sector_pairs) s
JOIN sector_pairs o ON o.market = s.market AND o.sector = s.sector AND o.pair = s.pair - shift
GROUP BY ALL
HAVING count(*) >= 3
