-- Reference statement for kpi_summary, over the definitions in cleaned_tables.sql.
, pc AS (SELECT customer_id, COUNT(*) AS n FROM valid_orders GROUP BY customer_id)
SELECT CAST(ROUND(COALESCE(SUM(revenue), 0), 2) AS DOUBLE) AS total_revenue, CAST(ROUND(COALESCE(SUM(profit), 0), 2) AS DOUBLE) AS total_profit,
       COUNT(*) AS total_orders, (SELECT COUNT(*) FROM pc) AS total_customers,
       CAST(ROUND((SUM(revenue)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS average_order_value,
       CAST(ROUND(100.0 * ((SELECT COUNT(*) FROM pc WHERE n >= 2)) / NULLIF((SELECT COUNT(*) FROM pc), 0), 2) AS DOUBLE) AS repeat_purchase_rate_pct,
       CAST(ROUND(100.0 * (SUM(profit)) / NULLIF(SUM(revenue), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM valid_orders
