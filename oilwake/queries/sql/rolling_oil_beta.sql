-- uses: sector_pairs
SELECT market, sector, date,
       CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
            THEN corr(y, x) OVER w END AS correlation,
       CASE WHEN min(x) OVER w < max(x) OVER w THEN regr_slope(y, x) OVER w END AS beta
FROM sector_pairs
WINDOW w AS (PARTITION BY market, sector ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60
