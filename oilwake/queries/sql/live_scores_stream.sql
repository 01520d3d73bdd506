-- uses: final_scores
SELECT * FROM final_scores QUALIFY date = max(date) OVER (PARTITION BY ticker)
