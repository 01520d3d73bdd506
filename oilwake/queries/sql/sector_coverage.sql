-- uses: bars
SELECT coalesce(u.market, '') AS market, coalesce(u.sector, '') AS sector,
       count(DISTINCT u.ticker) AS tickers, count(DISTINCT b.ticker) AS priced_tickers,
       count(b.date) AS bars, min(b.date) AS first_date, max(b.date) AS last_date
FROM universe u LEFT JOIN bars b ON b.ticker = u.ticker
GROUP BY ALL
