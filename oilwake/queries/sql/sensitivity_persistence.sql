-- uses: sector_sensitivity
WITH fits AS (
    SELECT * FROM sector_sensitivity JOIN event_windows USING (event) WHERE beta IS NOT NULL
), compared AS (
    SELECT now.market, now.event, now.sector, now.beta, avg(past.beta) AS earlier
    FROM fits now JOIN fits past USING (market, sector)
    WHERE past.end_date < now.start_date
    GROUP BY ALL
)
SELECT market, event, count(*)::INT AS sectors,
       CASE WHEN count(*) >= 3 AND min(beta) < max(beta) AND min(earlier) < max(earlier)
            THEN corr(beta, earlier) END AS correlation,
       avg((sign(beta) = sign(earlier))::DOUBLE) AS share_same_sign,
       avg(abs(beta - earlier)) AS mean_abs_error
FROM compared
GROUP BY market, event
