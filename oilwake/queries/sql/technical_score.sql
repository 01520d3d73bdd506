-- uses: momentum, golden_cross, volume_spike, rsi_signal, bollinger_signal
SELECT ticker, date, m.vote AS momentum_vote,
       (g.close IS NOT NULL)::INT AS cross_vote,
       (v.volume IS NOT NULL)::INT AS volume_vote,
       coalesce(r.vote, 0) AS rsi_vote,
       coalesce(b.vote, 0) AS band_vote,
       (momentum_vote + cross_vote + volume_vote + rsi_vote + band_vote) / 5 AS technical_score
FROM momentum m
LEFT JOIN golden_cross g USING (ticker, date)
LEFT JOIN volume_spike v USING (ticker, date)
LEFT JOIN rsi_signal r USING (ticker, date)
LEFT JOIN bollinger_signal b USING (ticker, date)
