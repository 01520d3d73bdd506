-- uses: sector_pairs
SELECT market, sector, event,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END
           AS correlation,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM sector_pairs JOIN event_windows ON date BETWEEN start_date AND end_date
GROUP BY ALL
