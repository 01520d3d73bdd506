-- uses: bars
SELECT ticker, bars.date, close, wti, w.date AS wti_date, brent, b.date AS brent_date,
       brent - wti AS spread
FROM bars
ASOF LEFT JOIN (SELECT date, wti FROM raw_oil_prices WHERE isfinite(wti)) w ON bars.date >= w.date
ASOF LEFT JOIN (SELECT date, brent FROM raw_oil_prices WHERE isfinite(brent)) b
    ON bars.date >= b.date
