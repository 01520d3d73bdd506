-- uses: series_returns
SELECT market, sector, date, count(*)::INT AS members, avg(daily_return) AS mean_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY market, sector ORDER BY date)
           AS index_value
FROM series_returns JOIN universe USING (ticker)
WHERE daily_return IS NOT NULL AND market <> '' AND sector <> ''
GROUP BY market, sector, date
