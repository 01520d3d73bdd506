-- uses: bars
WITH steps AS (
    SELECT ticker, market, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM bars
), skipped AS (
    SELECT ticker, market, previous, previous + unnest(range(1, date - previous))::INT AS date
    FROM steps
)
SELECT ticker, market, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_sessions
FROM skipped SEMI JOIN bars USING (market, date)
GROUP BY ticker, market, previous
