-- Two regressors solved through their correlations.
-- uses: sector_pairs
WITH moments AS (
    SELECT market, sector, count(*)::INT AS pairs, avg(y) AS mean_y, avg(x) AS mean_x,
           avg(m) AS mean_m,
           CASE WHEN min(x) < max(x) AND min(m) < max(m) AND corr(x, m) ^ 2 <= 0.999999
                THEN 1 - corr(x, m) ^ 2 END AS independent,
           (regr_slope(y, x) - regr_slope(y, m) * regr_slope(m, x)) / independent AS oil_beta,
           (regr_slope(y, m) - regr_slope(y, x) * regr_slope(x, m)) / independent AS market_beta
    FROM (SELECT *, median(y) OVER (PARTITION BY market, date, previous_date) AS m FROM sector_pairs)
    GROUP BY market, sector
    HAVING count(*) >= 30
)
SELECT market, sector, pairs, mean_y - oil_beta * mean_x - market_beta * mean_m AS alpha,
       oil_beta, market_beta
FROM moments
