-- uses: landed_bars
SELECT ticker, sum(copies)::BIGINT AS landed_rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (close IS NULL OR NOT isfinite(close)) AS missing_close,
       count(*) FILTER (isfinite(close) AND close <= 0) AS nonpositive_close,
       count(*) FILTER (isfinite(high) AND isfinite(low) AND high < low) AS inverted_range,
       count(*) FILTER (
           isfinite(high) AND isfinite(low) AND isfinite(close)
           AND high >= low AND (close > high OR close < low)
       ) AS close_outside_range,
       count(*) FILTER (isfinite(volume) AND (volume < 0 OR volume <> floor(volume))) AS bad_volume,
       count(*) FILTER (date < DATE '1990-01-01' OR date >= fetch_date) AS out_of_period
FROM (SELECT *, count(*) AS copies FROM landed_bars GROUP BY ALL)
GROUP BY ticker
