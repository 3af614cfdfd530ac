-- Reference statement for clv_by_tier, over the definitions in cleaned_tables.sql.
, cents AS (
  SELECT a.customer_id, g.customer_name, g.city, g.state, a.order_count, a.total_revenue,
         CAST(ROUND(a.total_revenue * 100) AS BIGINT) AS rev_cents, datediff('day', a.first_d, a.last_d) AS tenure
  FROM (SELECT customer_id, COUNT(*) AS order_count, SUM(revenue) AS total_revenue, MIN(order_date) AS first_d,
               MAX(order_date) AS last_d FROM valid_orders GROUP BY customer_id) a
  JOIN geo g ON a.customer_id = g.customer_id),
cf AS (SELECT *, (2 * rev_cents + order_count) // (2 * order_count) AS aov_cents FROM cents),
cv AS (SELECT *, CASE WHEN COALESCE(tenure, 0) <= 720 THEN (aov_cents * order_count * 3 + 1) // 2
                      ELSE (2 * aov_cents * order_count * 1080 + tenure) // (2 * tenure) END AS clv_cents FROM cf),
v AS (SELECT *, row_number() OVER (ORDER BY clv_cents, customer_id) AS r, COUNT(*) OVER () AS n FROM cv),
ltv AS (SELECT customer_id, customer_name, city, state, order_count, CAST(total_revenue AS DOUBLE) AS total_revenue,
               CAST(CAST(aov_cents AS DECIMAL(18,0)) * 0.01 AS DOUBLE) AS average_order_value,
               CAST(tenure AS INTEGER) AS customer_tenure_days,
               CAST(CAST(clv_cents AS DECIMAL(18,0)) * 0.01 AS DOUBLE) AS clv,
               ['Low', 'Medium', 'High', 'Top'][CASE WHEN n <= 1 THEN 1 ELSE GREATEST(1, CEIL((r - 1) * 4.0 / (n - 1))) END::INT] AS clv_tier
        FROM v)
SELECT clv_tier, CAST(list_position(['Low', 'Medium', 'High', 'Top'], clv_tier) AS INTEGER) AS tier_order, COUNT(*) AS customers,
       CAST(ROUND(AVG(CAST(clv AS DECIMAL(18,2))), 2) AS DOUBLE) AS avg_clv, CAST(SUM(CAST(clv AS DECIMAL(18,2))) AS DOUBLE) AS total_clv
FROM ltv GROUP BY clv_tier ORDER BY tier_order
