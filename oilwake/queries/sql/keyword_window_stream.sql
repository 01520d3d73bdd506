-- uses: scored_sightings
WITH mentions AS (
    SELECT id, source, unnest(keywords) AS keyword, floor(epoch(published) / 21600) AS slot
    FROM scored_sightings
    WHERE published IS NOT NULL
)
SELECT to_timestamp((slot - back) * 21600) AS window_start, keyword,
       count(DISTINCT id) AS stories, count(DISTINCT source) AS sources
FROM (SELECT *, unnest(range(4)) AS back FROM mentions)
GROUP BY ALL
