-- Reference statement for rfm_ntile, over the definitions in cleaned_tables.sql.
, rb AS (
  SELECT customer_id, MAX(order_date) AS last_date, COUNT(*) AS frequency, SUM(revenue) AS monetary
  FROM valid_orders GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL),
ref AS (SELECT MAX(order_date) AS d FROM valid_orders),
rec AS (SELECT rb.*, CAST(datediff('day', rb.last_date, ref.d) AS INTEGER) AS recency FROM rb, ref),
t AS (SELECT customer_id, recency, frequency, CAST(ROUND(monetary, 2) AS DOUBLE) AS monetary,
             CAST(6 - NTILE(5) OVER (ORDER BY recency, customer_id) AS INTEGER) AS r_score,
             CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM rec)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, r_score + f_score + m_score AS rfm_sum
FROM t ORDER BY rfm_sum DESC, customer_id LIMIT 20
