-- Reference statement for top_customers_per_state, over the definitions in cleaned_tables.sql.
, pc AS (SELECT customer_id, SUM(revenue) AS rev, MIN(state) AS state FROM valid_orders GROUP BY customer_id),
rk AS (SELECT *, CAST(RANK() OVER (PARTITION BY state ORDER BY rev DESC) AS INTEGER) AS rank_within_state FROM pc)
SELECT rk.customer_id, g.customer_name, rk.state, CAST(ROUND(rev, 2) AS DOUBLE) AS lifetime_revenue, rank_within_state
FROM rk LEFT JOIN geo g ON rk.customer_id = g.customer_id WHERE rank_within_state <= 3
