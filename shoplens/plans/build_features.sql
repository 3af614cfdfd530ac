-- Reference statement for build_features, over the definitions in cleaned_tables.sql.
, cf AS (SELECT c.customer_id, COALESCE(a.order_count, 0) AS order_count
            FROM customers_clean c LEFT JOIN cf_agg a ON c.customer_id = a.customer_id)
SELECT CAST(ROUND(COALESCE((SELECT SUM(revenue) FROM valid_orders), 0), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(COALESCE((SELECT SUM(profit) FROM valid_orders), 0), 2) AS DOUBLE) AS total_profit,
       CAST(ROUND(100.0 * ((SELECT SUM(profit) FROM valid_orders)) / NULLIF((SELECT SUM(revenue) FROM valid_orders), 0), 2) AS DOUBLE) AS profit_margin_pct,
       CAST(ROUND(100.0 * ((SELECT COUNT(DISTINCT customer_id) FROM cf WHERE order_count > 1)) / NULLIF((SELECT COUNT(DISTINCT customer_id) FROM cf), 0), 2) AS DOUBLE) AS repeat_rate_all_pct,
       CAST(ROUND(100.0 * ((SELECT COUNT(DISTINCT customer_id) FROM cf WHERE order_count > 1)) / NULLIF((SELECT COUNT(DISTINCT customer_id) FROM cf WHERE order_count > 0), 0), 2) AS DOUBLE) AS repeat_rate_active_pct
