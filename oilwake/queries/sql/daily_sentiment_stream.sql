-- uses: scored_sightings
WITH counted AS (
    SELECT *, (published AT TIME ZONE 'UTC')::DATE AS date
    FROM scored_sightings
    WHERE fetched_at <= published + INTERVAL 48 HOURS
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY fetched_at, entry_id) = 1
)
SELECT date, count(*) AS stories, avg(sentiment) AS mean_sentiment
FROM counted
WHERE len(keywords) > 0
  AND date + INTERVAL 72 HOURS <= (SELECT max(fetched_at) AT TIME ZONE 'UTC' FROM headlines)
GROUP BY date
