-- Reference statement for headline_kpis, over the definitions in cleaned_tables.sql.
SELECT CAST(ROUND(COALESCE(SUM(revenue), 0), 2) AS DOUBLE) AS total_revenue, CAST(ROUND(COALESCE(SUM(profit), 0), 2) AS DOUBLE) AS total_profit,
       COUNT(*) AS total_orders, CAST(ROUND((SUM(revenue)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS average_order_value,
       CAST(ROUND(100.0 * (SUM(profit)) / NULLIF(SUM(revenue), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM valid_orders
