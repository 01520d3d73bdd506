-- Exponential averages and Wilder's mean gain and loss, stepped through bar by bar.
-- uses: rolling_bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ticker, date, bar, close, change FROM rolling_bars
), step AS (
    SELECT ticker, date, bar, close AS fast, close AS slow,
           0::DOUBLE AS signal, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM numbered
    WHERE bar = 1
    UNION ALL
    SELECT b.ticker, b.date, b.bar,
           s.fast + (b.close - s.fast) * 2 / 13 AS next_fast,
           s.slow + (b.close - s.slow) * 2 / 27 AS next_slow,
           s.signal + (next_fast - next_slow - s.signal) * 2 / 10,
           (CASE WHEN b.bar <= 15 THEN 14 ELSE 13 END * s.gain + greatest(b.change, 0)) / 14,
           (CASE WHEN b.bar <= 15 THEN 14 ELSE 13 END * s.loss + greatest(-b.change, 0)) / 14
    FROM step s JOIN numbered b ON b.ticker = s.ticker AND b.bar = s.bar + 1
)
SELECT ticker, date,
       CASE WHEN bar < 15 THEN NULL WHEN gain + loss = 0 THEN 50
            ELSE 100 * gain / (gain + loss) END AS rsi14,
       fast - slow AS macd, signal AS macd_signal
FROM step
