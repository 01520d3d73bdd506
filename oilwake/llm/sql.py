"""DuckDB SQL reference implementations of selected corpus queries, for independent validation."""

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id,
           max(doc_id) OVER same AS keep_id,
           count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = r"""
    WITH texts AS (
        SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents
              UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ), windows AS (
        SELECT DISTINCT item_id, least(len(words), 10) AS size, unnest(
            [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
        ) AS phrase
        FROM texts
        WHERE doc_id IS NULL AND len(words) > 0
    ), runs AS (
        SELECT doc_id, start,
               list(word) OVER (PARTITION BY doc_id ORDER BY start
                                ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
              FROM texts WHERE doc_id IS NOT NULL)
    ), hits AS (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM (SELECT *, array_to_string(ahead[:size], ' ') AS phrase
              FROM runs, (SELECT DISTINCT size FROM windows))
        JOIN windows USING (size, phrase)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
           count(DISTINCT hits.item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
               AS items_sha256,
           count(word) > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id
"""
