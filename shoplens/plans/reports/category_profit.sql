-- Reference statement for category_profit, over the definitions in cleaned_tables.sql.
SELECT category, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS category_revenue, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS category_profit,
       CAST(ROUND(100.0 * (SUM(profit)) / NULLIF(SUM(revenue), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM valid_lines GROUP BY category HAVING SUM(revenue) > 0
