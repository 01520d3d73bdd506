-- uses: stories
SELECT (published AT TIME ZONE 'UTC')::DATE AS date, count(*) AS stories,
       avg(sentiment) AS mean_sentiment,
       count(*) FILTER (sentiment >= 0.05) AS positive,
       count(*) FILTER (sentiment <= -0.05) AS negative
FROM stories
WHERE len(keywords) > 0 AND published IS NOT NULL
GROUP BY ALL
