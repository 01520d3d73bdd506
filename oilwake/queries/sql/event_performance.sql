-- uses: align_oil_sector
WITH paths AS (
    SELECT event, market, sector, date, index_value, wti,
           max(index_value) OVER (PARTITION BY event, market, sector ORDER BY date) AS peak
    FROM align_oil_sector JOIN event_windows ON date BETWEEN start_date AND end_date
), totals AS (
    SELECT event, market, sector, count(*)::INT AS observations,
           arg_max(index_value, date) / arg_min(index_value, date) - 1 AS sector_return,
           arg_max(wti, date) / arg_min(wti, date) - 1 AS oil_return,
           max(1 - index_value / peak) AS max_drawdown
    FROM paths
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT *, row_number() OVER (
    PARTITION BY event, market ORDER BY round(sector_return, 9) DESC, sector
)::INT AS rank
FROM totals
