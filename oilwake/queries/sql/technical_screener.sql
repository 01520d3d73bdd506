-- uses: bars, liquidity_filter, technical_score, sensitive_stocks
SELECT ticker, l.market, date, s.name, s.sector, t.technical_score,
       row_number() OVER (PARTITION BY l.market ORDER BY t.technical_score DESC, ticker)::INT AS rank
FROM (SELECT ticker, max(date) AS date FROM bars GROUP BY ticker)
JOIN liquidity_filter l USING (ticker, date)
JOIN technical_score t USING (ticker, date)
JOIN sensitive_stocks s USING (ticker)
WHERE date >= (SELECT max(date) FROM bars) - 7
