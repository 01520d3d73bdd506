-- uses: landed_bars
WITH RECURSIVE closes AS (
    SELECT ticker, date, fetched_at, fetch_id, arg_max(close, bar_time) AS close
    FROM landed_bars
    WHERE loadable AND landed_bars.close > 0
    GROUP BY ALL
), ratios AS (
    SELECT *, close / lag(close) OVER w AS ratio, lag(fetched_at) OVER w AS fetched_before
    FROM closes
    WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id)
), proposed AS (
    SELECT ticker, fetched_at, fetch_id, median(ratio) AS seen
    FROM ratios
    WHERE abs(ratio - 1) >= 0.003 - 1e-7
    GROUP BY ALL
), agreed AS (
    SELECT ticker, fetched_at, fetch_id, seen, count(*)::INT AS restated_bars,
           min(date) AS first_date, max(date) AS last_date, min(fetched_before) AS stale_since
    FROM ratios JOIN proposed USING (ticker, fetched_at, fetch_id)
    WHERE abs(ratio / seen - 1) <= least(0.25 * abs(seen - 1), 0.02) + 1e-7
    GROUP BY ALL
), sightings AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS turn
    FROM agreed a
    WHERE restated_bars >= 2 AND restated_bars >= 0.9::DOUBLE * (
        SELECT count(ratio) FROM ratios r
        WHERE r.ticker = a.ticker AND r.fetched_at = a.fetched_at AND r.fetch_id = a.fetch_id
          AND r.date <= a.last_date
    )
), walk AS (
    SELECT DISTINCT ticker, 0::BIGINT AS turn, NULL::DOUBLE AS factor,
           []::STRUCT(shown TIMESTAMPTZ, size DOUBLE)[] AS events
    FROM sightings
    UNION ALL
    SELECT ticker, turn, fresh,
           list_append(events, {shown: fetched_at, size: coalesce(fresh, 1)})
    FROM (
        SELECT *, if(abs(ln(seen / known)) < abs(ln(seen)), seen / known, seen) AS own,
               if(abs(own - 1) >= 0.003 - 1e-7
                  AND abs(seen / known - 1) > least(0.25 * abs(known - 1), 0.02) + 1e-7,
                  own, NULL) AS fresh
        FROM (
            SELECT s.*, events,
                   coalesce(list_product([e.size FOR e IN events IF e.shown > stale_since]), 1)
                       AS known
            FROM walk w JOIN sightings s ON s.ticker = w.ticker AND s.turn = w.turn + 1
        )
    )
)
SELECT ticker, fetch_id, fetched_at, restated_bars, first_date, last_date, factor,
       CASE WHEN greatest(factor, 1 / factor) >= 1.25 - 1e-7 THEN 'split'
            WHEN factor < 1 THEN 'dividend' END AS kind
FROM sightings JOIN walk USING (ticker, turn)
WHERE kind IS NOT NULL
