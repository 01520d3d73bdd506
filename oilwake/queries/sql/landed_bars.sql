-- Every landed price row with its trade date, its fetch day and whether it can become a bar.
SELECT *,
       CASE WHEN ends_with(ticker, '.T') THEN 'JP' ELSE 'US' END AS market,
       bar_time::DATE AS date,
       (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       coalesce(isfinite(close), false) AND date >= DATE '1990-01-01' AND date < fetch_date
           AS loadable
FROM price_bars
