-- uses: stories
WITH days AS (
    SELECT keyword, (published AT TIME ZONE 'UTC')::DATE AS date, count(*) AS stories
    FROM (SELECT published, unnest(keywords) AS keyword FROM stories WHERE published IS NOT NULL)
    GROUP BY ALL
)
SELECT d.keyword, d.date, d.stories, coalesce(sum(e.stories), 0) / 28 AS baseline,
       d.stories >= 5 AND 28 * d.stories >= 3 * coalesce(sum(e.stories), 0) AS is_burst
FROM days d LEFT JOIN days e ON e.keyword = d.keyword AND e.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY d.keyword, d.date, d.stories
