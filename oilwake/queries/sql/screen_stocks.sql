-- uses: bars, build_indicators
SELECT ticker, market, date, close, ma50, ma200, rsi14, volume_ratio
FROM bars JOIN build_indicators USING (ticker, date)
WHERE date <= DATE '2025-12-15'
QUALIFY date = max(date) OVER (PARTITION BY ticker)
    AND ma50 > ma200 + 1e-7 AND rsi14 < 70 - 1e-7 AND volume_ratio >= 0.5 - 1e-7
