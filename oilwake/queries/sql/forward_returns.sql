-- Each bar's return over the next 1, 5 and 20 bars, where both closes are positive.
-- uses: rolling_bars
SELECT now.ticker, now.market, now.date, horizon, later.close / now.close - 1 AS forward_return
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM rolling_bars) now
JOIN rolling_bars later ON later.ticker = now.ticker AND later.bar = now.bar + horizon
WHERE now.close > 0 AND later.close > 0
