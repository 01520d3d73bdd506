-- uses: final_scores
WITH starts AS (
    SELECT *, lag(signal) OVER w AS old_signal, row_number() OVER w AS bar
    FROM final_scores
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY old_signal IS DISTINCT FROM signal
)
SELECT ticker, date, old_signal, signal AS new_signal, final_score,
       (bar - lag(bar) OVER (PARTITION BY ticker ORDER BY date))::INT AS bars_held
FROM starts
QUALIFY bars_held IS NOT NULL
