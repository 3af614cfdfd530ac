-- Reference statement for payment_reconciliation, over the definitions in cleaned_tables.sql.
, paid AS (
  SELECT order_id, SUM(payment_amount) AS charged, SUM(payment_amount) FILTER (payment_status = 'Success') AS received
  FROM payments_clean GROUP BY order_id),
sums AS (
  SELECT o.order_id, o.order_status, o.revenue, COALESCE(p.charged, 0) AS charged, COALESCE(p.received, 0) AS received
  FROM orders_enriched o LEFT JOIN paid p ON o.order_id = p.order_id)
SELECT order_id, order_status, revenue, charged, received, abs(charged - revenue) <= 0.05 AS amount_matches,
       CASE WHEN order_status = 'Cancelled' THEN 0 ELSE revenue END - received AS revenue_gap
FROM sums
