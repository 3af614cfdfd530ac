-- Reference statement for best_months, over the definitions in cleaned_tables.sql.
, mt AS (SELECT year_month, SUM(revenue) AS rev, SUM(profit) AS prof, COUNT(*) AS n FROM valid_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT * FROM (SELECT 'revenue' AS metric, year_month, CAST(ROUND(rev, 2) AS DOUBLE) AS value FROM mt ORDER BY rev DESC, year_month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'profit' AS metric, year_month, CAST(ROUND(prof, 2) AS DOUBLE) AS value FROM mt ORDER BY prof DESC, year_month LIMIT 1)
