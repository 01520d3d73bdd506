-- uses: rolling_bars
SELECT now.ticker, now.date, now.close, before.close AS previous_close, after.close AS next_close,
       CASE WHEN now.close <= 0 THEN 'not_positive'
            WHEN before.close IS NULL OR after.close IS NULL THEN NULL
            WHEN before.close <= 0 OR after.close <= 0 THEN NULL
            WHEN now.close >= 5 * before.close AND now.close >= 5 * after.close THEN 'spike'
            WHEN 5 * now.close <= before.close AND 5 * now.close <= after.close THEN 'dip'
       END AS defect
FROM rolling_bars now
LEFT JOIN rolling_bars before ON before.ticker = now.ticker AND before.bar = now.bar - 1
LEFT JOIN rolling_bars after ON after.ticker = now.ticker AND after.bar = now.bar + 1
WHERE defect IS NOT NULL
