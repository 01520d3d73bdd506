-- Every distinct sighting of a story with its keywords, lexicon hits and sentiment.
WITH sightings AS (
    SELECT DISTINCT *, list_transform(
        regexp_extract_all(coalesce(title, ''), '[\p{L}\p{N}]+'), lambda w: lower(w)
    ) AS words
    FROM headlines
), hits AS (
    SELECT entry_id, count(*) AS hits, sum(valence * CASE
        WHEN list_has_any(words[greatest(place - 3, 1):place - 1], ['not', 'no', 'never'])
        THEN -0.74 ELSE 1 END) AS s
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM sightings)
    JOIN lexicon ON token = word AND isfinite(valence)
    GROUP BY entry_id
)
SELECT sightings.*,
       list_filter(
           ['hormuz', 'iran', 'oil', 'opec', 'sanctions', 'trump'], lambda k: list_contains(words, k)
       ) AS keywords,
       coalesce(hits, 0)::INT AS hits, coalesce(s / sqrt(s * s + 15), 0) AS sentiment
FROM sightings LEFT JOIN hits USING (entry_id)
