-- uses: bars, technical_score
SELECT date, market,
       row_number() OVER (PARTITION BY date, market ORDER BY t.technical_score DESC, ticker)::INT
           AS rank,
       ticker, t.technical_score
FROM bars JOIN technical_score t USING (ticker, date)
QUALIFY rank <= 10
