WITH tested AS (
    SELECT 'universe' AS table_name, NULL::DATE AS date, MAP {
        'market': market = if(ends_with(ticker, '.T'), 'JP', 'US'),
        'index_name': index_name IN ('Nikkei225', 'TOPIX500', 'SP500'),
        'has_history': ticker IN (
            SELECT ticker
            FROM universe u
            LEFT JOIN sector_map m ON m.market = u.market AND m.sector = u.sector
            SEMI JOIN (FROM sector_indices WHERE source IS DISTINCT FROM 'JPX') s
                ON s.market = u.market AND s.sector = coalesce(m.index_sector, u.sector)
        )
    } AS rules
    FROM universe
    UNION ALL
    SELECT 'raw_prices', date, MAP {
        'market': market = if(ends_with(ticker, '.T'), 'JP', 'US'),
        'in_universe': ticker IN (SELECT ticker FROM universe),
        'close': isfinite(close) AND close > 0
    }
    FROM raw_prices
    UNION ALL
    SELECT 'sector_indices', date, MAP {
        'market': market IN ('JP', 'US'),
        'index_value': isfinite(index_value) AND index_value > 0,
        'has_oil': date IN (SELECT date FROM raw_oil_prices WHERE isfinite(wti) AND wti > 0)
    }
    FROM sector_indices
    UNION ALL
    SELECT 'raw_oil_prices', date, MAP {'has_price': isfinite(wti) OR isfinite(brent)}
    FROM raw_oil_prices
), outcomes AS (
    SELECT table_name, date, unnest(map_keys(rules)) AS rule,
           unnest(map_values(rules)) IS NOT TRUE AS broken
    FROM tested
), names (table_name, rules) AS (
    VALUES ('universe', ['market', 'index_name', 'has_history']),
           ('raw_prices', ['market', 'in_universe', 'close']),
           ('sector_indices', ['market', 'index_value', 'has_oil']),
           ('raw_oil_prices', ['has_price'])
)
SELECT table_name, rule, count(broken) AS checked, count(*) FILTER (broken) AS failed,
       min(date) FILTER (broken) AS first_date, max(date) FILTER (broken) AS last_date
FROM (SELECT table_name, unnest(rules) AS rule FROM names)
LEFT JOIN outcomes USING (table_name, rule)
GROUP BY ALL
