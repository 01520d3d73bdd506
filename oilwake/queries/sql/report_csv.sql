-- uses: bars, final_scores
SELECT date, b.market,
       row_number() OVER (PARTITION BY date, b.market ORDER BY round(final_score, 9) DESC, ticker)::INT
           AS rank,
       ticker, coalesce(u.name, '') AS name, coalesce(u.sector, '') AS sector, final_score, signal
FROM final_scores JOIN bars b USING (ticker, date) LEFT JOIN universe u USING (ticker)
QUALIFY rank <= 10
