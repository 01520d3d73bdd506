-- uses: technical_score, daily_sentiment
SELECT ticker, t.date, t.technical_score, coalesce(mean_sentiment, 0) AS sentiment_score,
       t.technical_score * (1 + 0.5 * sentiment_score) AS final_score,
       CASE WHEN final_score >= 0.3 - 1e-7 THEN 'BUY'
            WHEN final_score <= -0.3 + 1e-7 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM technical_score t LEFT JOIN daily_sentiment s ON s.date = t.date - 1
