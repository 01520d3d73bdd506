-- uses: technical_score, forward_returns
SELECT market, signal, vote, horizon, count(*) AS bars, avg(forward_return) AS mean_return,
       avg((forward_return > 0)::INT) AS share_up
FROM (
    SELECT ticker, date, unnest(['momentum', 'cross', 'volume', 'rsi', 'band']) AS signal,
           unnest([momentum_vote, cross_vote, volume_vote, rsi_vote, band_vote]) AS vote
    FROM technical_score
) JOIN forward_returns USING (ticker, date)
GROUP BY ALL
