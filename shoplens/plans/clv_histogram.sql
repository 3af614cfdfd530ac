-- Reference statement for clv_histogram, over the definitions in cleaned_tables.sql.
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
        FROM v),
x0 AS (SELECT customer_id, clv_cents FROM cv),
cap AS (SELECT quantile_cont(clv_cents, 0.95) / 100 AS c FROM x0),
x AS (SELECT LEAST(CAST(clv_cents AS DOUBLE) / 100, cap.c) AS v FROM x0, cap),
b AS (SELECT MIN(v) AS lo, (SELECT c FROM cap) AS hi FROM x),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(50)),
edges AS (SELECT bin, lo + (hi - lo) / 50 * (bin - 1) AS lower,
                 CASE WHEN bin = 50 THEN hi ELSE lo + (hi - lo) / 50 * bin END AS upper FROM g, b),
assigned AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE (SELECT MAX(e.bin) FROM edges e WHERE e.lower <= x.v) END AS bin
             FROM x, b)
SELECT e.bin, e.lower, e.upper, COUNT(a.bin) AS customers
FROM edges e LEFT JOIN assigned a ON a.bin = e.bin GROUP BY e.bin, e.lower, e.upper ORDER BY e.bin
