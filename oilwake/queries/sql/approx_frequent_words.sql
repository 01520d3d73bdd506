-- uses: stories
SELECT word, count(*) AS occurrences
FROM (SELECT keywords, unnest(words) AS word FROM stories WHERE len(keywords) > 0)
WHERE NOT list_contains(keywords, word) AND word NOT IN (SELECT token FROM lexicon)
GROUP BY word
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
