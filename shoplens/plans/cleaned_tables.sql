-- Cleaned, enriched and customer-level tables over the raw shop tables, in DuckDB.
-- Every job's reference statement starts with these definitions.
WITH
c_dist AS (SELECT DISTINCT * FROM customers),
c_norm AS (
  SELECT customer_id, regexp_replace(customer_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer_name,
         COALESCE(email, 'unknown@unknown.com') AS email, (CASE WHEN gender IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS gender,
         CASE WHEN age BETWEEN 13 AND 100 THEN age END AS age,
         (CASE WHEN city IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS city, (CASE WHEN state IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS state, (CASE WHEN regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(signup_date AS DATE) END) AS signup_date
  FROM c_dist),
customers_clean AS (
  SELECT customer_id, customer_name, email, gender,
         CAST(COALESCE(age, (SELECT floor(median(age)) FROM c_norm)) AS INTEGER) AS age,
         city, state, signup_date
  FROM c_norm),
p_kept AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) AS _rn FROM products) WHERE _rn = 1),
p_norm AS (
  SELECT product_id, regexp_replace(product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS product_name, (CASE WHEN category IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS category,
         (CASE WHEN sub_category IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(sub_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(sub_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(sub_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(sub_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS sub_category, regexp_replace(brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS brand,
         CAST(cost_price AS DECIMAL(18,2)) AS cost_price, CAST(selling_price AS DECIMAL(18,2)) AS selling_price
  FROM p_kept),
p_med AS (SELECT category, CAST(CAST(quantile_cont(CAST(ROUND(cost_price * 100) AS BIGINT), 0.5) AS DECIMAL(20,1)) / 100 AS DECIMAL(18,2)) AS m FROM p_norm
          WHERE cost_price IS NOT NULL GROUP BY category),
p_cost AS (SELECT p.product_id, p.product_name, p.category, p.sub_category, p.brand,
                  COALESCE(p.cost_price, m.m) AS cost_price, p.selling_price
           FROM p_norm p LEFT JOIN p_med m ON p.category = m.category),
products_clean AS (
  SELECT product_id, product_name, category, sub_category, brand, cost_price,
         CAST(CASE WHEN selling_price <= cost_price THEN ROUND(cost_price * 1.25, 2) ELSE selling_price END AS DECIMAL(18,2))
           AS selling_price
  FROM p_cost),
o_kept AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS _rn FROM shop_orders) WHERE _rn = 1),
o_norm AS (
  SELECT order_id, customer_id, (CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END) AS order_date,
         (CASE WHEN COALESCE(order_status, 'Unknown') IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(COALESCE(order_status, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(COALESCE(order_status, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(COALESCE(order_status, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(COALESCE(order_status, 'Unknown'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS order_status,
         (CASE WHEN regexp_matches(shipping_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(shipping_date AS DATE) END) AS shipping_date,
         CASE WHEN (CASE WHEN regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(delivery_date AS DATE) END) < (CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END) THEN NULL ELSE (CASE WHEN regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(delivery_date AS DATE) END) END
           AS delivery_date,
         payment_id
  FROM o_kept),
orders_clean AS (SELECT * FROM o_norm WHERE customer_id IN (SELECT customer_id FROM customers_clean)),
i_q AS (SELECT order_item_id, order_id, product_id, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price, discount
        FROM order_items WHERE quantity IS NULL OR quantity BETWEEN 1 AND 50),
i_med AS (SELECT product_id, CAST(CAST(quantile_cont(CAST(ROUND(unit_price * 100) AS BIGINT), 0.5) AS DECIMAL(20,1)) / 100 AS DECIMAL(18,2)) AS m FROM i_q
          WHERE unit_price IS NOT NULL GROUP BY product_id),
i_p AS (SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, COALESCE(i.unit_price, m.m) AS unit_price,
               i.discount FROM i_q i LEFT JOIN i_med m ON i.product_id = m.product_id),
order_items_clean AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price,
         CAST(LEAST(GREATEST(COALESCE(CAST(discount AS DECIMAL(5,4)), 0), 0), 0.9) AS DECIMAL(5,4)) AS discount
  FROM i_p
  WHERE unit_price IS NOT NULL
    AND order_id IN (SELECT order_id FROM orders_clean)
    AND product_id IN (SELECT product_id FROM products_clean)),
pay_kept AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY ingest_seq) AS _rn FROM payments) WHERE _rn = 1),
payments_clean AS (
  SELECT payment_id, order_id, (CASE WHEN payment_method IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(payment_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(payment_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(payment_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(payment_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS payment_method,
         (CASE WHEN payment_status IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(payment_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(payment_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(payment_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(payment_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS payment_status,
         CASE WHEN payment_amount IS NULL OR CAST(payment_amount AS DECIMAL(18,2)) < 0 THEN CAST(0 AS DECIMAL(18,2))
              ELSE CAST(payment_amount AS DECIMAL(18,2)) END AS payment_amount
  FROM pay_kept WHERE order_id IN (SELECT order_id FROM orders_clean)),
s_id AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY shipping_id ORDER BY ingest_seq) AS _rn FROM shipping) WHERE _rn = 1),
s_ord AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS _rn FROM s_id) WHERE _rn = 1),
s_norm AS (
  SELECT shipping_id, order_id, (CASE WHEN regexp_matches(shipping_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(shipping_date AS DATE) END) AS shipping_date, (CASE WHEN regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(delivery_date AS DATE) END) AS delivery_date,
         (CASE WHEN shipping_method IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(regexp_replace(shipping_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(regexp_replace(shipping_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i - 1, 1), '^\p{L}$') THEN upper(substring(regexp_replace(shipping_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(shipping_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), i, 1)) END), '') END) AS shipping_method, CAST(shipping_cost AS DECIMAL(18,2)) AS shipping_cost
  FROM s_ord),
s_med AS (SELECT shipping_method, CAST(CAST(quantile_cont(CAST(ROUND(shipping_cost * 100) AS BIGINT), 0.5) AS DECIMAL(20,1)) / 100 AS DECIMAL(18,2)) AS m FROM s_norm
          WHERE shipping_cost IS NOT NULL GROUP BY shipping_method),
shipping_clean AS (
  SELECT s.shipping_id, s.order_id, s.shipping_date, s.delivery_date, s.shipping_method,
         COALESCE(s.shipping_cost, m.m) AS shipping_cost
  FROM s_norm s LEFT JOIN s_med m ON s.shipping_method = m.shipping_method
  WHERE s.order_id IN (SELECT order_id FROM orders_clean)),
r_id AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) AS _rn FROM reviews) WHERE _rn = 1),
r_ord AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS _rn FROM r_id) WHERE _rn = 1),
r_fill AS (SELECT *, COALESCE(rating, (SELECT median(rating) FROM r_ord)) AS r FROM r_ord),
reviews_clean AS (
  SELECT review_id, order_id, customer_id, product_id,
         CAST(LEAST(GREATEST(round_even(r, 0), 1), 5) AS INTEGER) AS rating, (CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(review_date AS DATE) END) AS review_date
  FROM r_fill
  WHERE order_id IN (SELECT order_id FROM orders_clean)
    AND customer_id IN (SELECT customer_id FROM customers_clean)
    AND product_id IN (SELECT product_id FROM products_clean)),
ie AS (
  SELECT i.*, p.category, p.sub_category, p.brand, p.cost_price, p.selling_price,
         ROUND(i.quantity * i.unit_price * (1 - i.discount), 2) AS revenue,
         ROUND(i.quantity * i.unit_price * i.discount, 2) AS discount_amount,
         ROUND(i.quantity * p.cost_price, 2) AS cost
  FROM order_items_clean i LEFT JOIN products_clean p ON i.product_id = p.product_id),
order_items_enriched AS (
  SELECT *, revenue - cost AS profit,
         CASE WHEN revenue > 0 AND revenue - cost IS NOT NULL
              THEN CAST(ROUND((revenue - cost) / revenue, 4) AS DOUBLE) ELSE 0 END AS profit_margin
  FROM ie),
o_tot AS (
  SELECT order_id, SUM(revenue) AS revenue, SUM(cost) AS cost, SUM(profit) AS profit,
         SUM(discount_amount) AS discount_amount, SUM(quantity) AS item_count,
         COUNT(DISTINCT product_id) AS distinct_products
  FROM order_items_enriched GROUP BY order_id),
geo AS (SELECT customer_id, MIN(customer_name) AS customer_name, MIN(city) AS city, MIN(state) AS state
        FROM customers_clean GROUP BY customer_id),
pay1 AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_id) AS _rn FROM payments_clean) WHERE _rn = 1),
oe AS (
  SELECT o.*, COALESCE(t.revenue, 0) AS revenue, COALESCE(t.cost, 0) AS cost, COALESCE(t.profit, 0) AS profit,
         COALESCE(t.discount_amount, 0) AS discount_amount, COALESCE(t.item_count, 0) AS item_count,
         COALESCE(t.distinct_products, 0) AS distinct_products,
         strftime(o.order_date, '%Y-%m') AS year_month, dayname(o.order_date) AS day_of_week,
         datediff('day', o.order_date, o.delivery_date) AS delivery_days,
         pay1.payment_method, pay1.payment_status, s.shipping_method, s.shipping_cost, g.city, g.state,
         COUNT(*) OVER (PARTITION BY o.customer_id) AS customer_order_count,
         row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date NULLS LAST, o.order_id)
           AS customer_order_seq
  FROM orders_clean o
  LEFT JOIN o_tot t ON o.order_id = t.order_id
  LEFT JOIN pay1 ON o.order_id = pay1.order_id
  LEFT JOIN shipping_clean s ON o.order_id = s.order_id
  LEFT JOIN geo g ON o.customer_id = g.customer_id),
orders_enriched AS (SELECT *, customer_order_seq = 1 AS is_first_order, customer_order_count > 1 AS is_repeat_customer
                    FROM oe),
valid_orders AS (SELECT * FROM orders_enriched WHERE order_status <> 'Cancelled'),
valid_lines AS (SELECT * FROM order_items_enriched WHERE order_id IN (SELECT order_id FROM valid_orders)),
cf_agg AS (
  SELECT customer_id, COUNT(*) AS order_count, SUM(revenue) AS total_revenue, SUM(profit) AS total_profit
  FROM valid_orders GROUP BY customer_id),
active_customers AS (
  SELECT a.customer_id, a.order_count, a.total_revenue, g.state
  FROM cf_agg a JOIN geo g ON a.customer_id = g.customer_id)
