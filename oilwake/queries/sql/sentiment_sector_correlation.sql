-- uses: sector_pairs, daily_sentiment
SELECT market, sector, count(*)::INT AS matches,
       CASE WHEN min(s) < max(s) AND min(y) < max(y) THEN corr(y, s) END AS sector_correlation,
       CASE WHEN min(s) < max(s) AND min(x) < max(x) THEN corr(x, s) END AS oil_correlation
FROM sector_pairs JOIN (SELECT date + 1 AS date, mean_sentiment AS s FROM daily_sentiment) USING (date)
GROUP BY ALL
HAVING count(*) >= 3
