-- Reference statement for dq_value_rules, over the definitions in cleaned_tables.sql.
, rb AS (
  SELECT customer_id, MAX(order_date) AS last_date, COUNT(*) AS frequency, SUM(revenue) AS monetary
  FROM valid_orders GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL),
ref AS (SELECT MAX(order_date) + 1 AS d FROM valid_orders),
rec AS (SELECT rb.*, CAST(datediff('day', rb.last_date, ref.d) AS INTEGER) AS recency FROM rb, ref),
edges AS (SELECT quantile_cont(recency, 0.2) AS p20, quantile_cont(recency, 0.4) AS p40,
                 quantile_cont(recency, 0.6) AS p60, quantile_cont(recency, 0.8) AS p80, COUNT(*) AS n FROM rec),
scored AS (
  SELECT rec.*, CAST(5 - ((p20 < recency)::INT + (p40 < recency)::INT + (p60 < recency)::INT + (p80 < recency)::INT) AS INTEGER) AS R_score,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr, row_number() OVER (ORDER BY monetary, customer_id) AS mr, n
  FROM rec, edges),
s2 AS (SELECT *, CAST(CASE WHEN n <= 1 THEN 1 ELSE GREATEST(1, CEIL((fr - 1) * 5.0 / (n - 1))) END AS INTEGER) AS F_score,
              CAST(CASE WHEN n <= 1 THEN 1 ELSE GREATEST(1, CEIL((mr - 1) * 5.0 / (n - 1))) END AS INTEGER) AS M_score FROM scored),
rfm AS (
  SELECT s2.customer_id, g.customer_name, g.city, g.state, recency, frequency, CAST(monetary AS DECIMAL(18,2)) AS monetary,
         R_score, F_score, M_score, CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score,
         R_score + F_score + M_score AS RFM_sum,
         CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
              WHEN F_score >= 4 AND M_score >= 3 AND R_score >= 2 THEN 'Loyal Customers'
              WHEN R_score >= 4 AND F_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
              WHEN R_score >= 4 AND F_score <= 2 THEN 'New Customers'
              WHEN R_score = 1 AND F_score >= 4 AND M_score >= 4 THEN 'Can''t Lose Them'
              WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
              WHEN R_score <= 2 AND F_score <= 2 AND M_score <= 2 AND R_score + F_score + M_score > 3 THEN 'Hibernating'
              WHEN R_score = 1 AND F_score = 1 AND M_score = 1 THEN 'Lost'
              ELSE 'Hibernating' END AS segment
  FROM s2 LEFT JOIN geo g ON s2.customer_id = g.customer_id)
SELECT 'revenue_non_negative' AS rule, (SELECT COUNT(*) FROM orders_enriched WHERE revenue < 0) AS violations
UNION ALL SELECT 'quantity_positive', (SELECT COUNT(*) FROM order_items_clean WHERE quantity <= 0)
UNION ALL SELECT 'age_in_range', (SELECT COUNT(*) FROM customers_clean WHERE NOT (age BETWEEN 13 AND 100))
UNION ALL SELECT 'scores_in_range', (SELECT COUNT(*) FROM rfm WHERE NOT (R_score BETWEEN 1 AND 5) OR NOT (F_score BETWEEN 1 AND 5)
                                     OR NOT (M_score BETWEEN 1 AND 5))
UNION ALL SELECT 'known_segment', (SELECT COUNT(*) FROM rfm WHERE segment NOT IN ('Champions', 'Loyal Customers',
            'Potential Loyalists', 'New Customers', 'At Risk', 'Can''t Lose Them', 'Hibernating', 'Lost'))
UNION ALL SELECT 'order_date_present', (SELECT COUNT(*) FROM orders_enriched WHERE order_date IS NULL)
UNION ALL SELECT 'order_date_in_range', (SELECT COUNT(*) FROM orders_enriched
            WHERE NOT (order_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'))
