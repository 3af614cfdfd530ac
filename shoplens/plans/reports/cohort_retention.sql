-- Reference statement for cohort_retention, over the definitions in cleaned_tables.sql.
, signup AS (
  SELECT customer_id, date_trunc('month', MIN(signup_date)) AS cohort FROM customers_clean
  GROUP BY customer_id HAVING MIN(signup_date) IS NOT NULL),
sold AS (SELECT customer_id, date_trunc('month', order_date) AS month FROM valid_orders WHERE order_date IS NOT NULL),
periods AS (
  SELECT s.customer_id, s.cohort, m.months_after, s.cohort + to_months(CAST(m.months_after AS INTEGER)) AS later
  FROM signup s, (VALUES (1), (3), (6)) AS m(months_after)),
people AS (
  SELECT p.cohort, p.months_after, p.customer_id, COUNT(*) FILTER (o.month = p.later) AS then_n,
         COUNT(*) FILTER (o.month BETWEEN p.cohort AND p.later) AS until_n
  FROM periods p LEFT JOIN sold o ON o.customer_id = p.customer_id
  WHERE p.later <= (SELECT MAX(month) FROM sold) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_after, COUNT(*) AS customers,
       COUNT(*) FILTER (then_n > 0) AS retained_customers, COUNT(*) FILTER (until_n > 1) AS repeat_customers,
       CAST(ROUND(CAST(100 * COUNT(*) FILTER (then_n > 0) AS DECIMAL(20,6)) / COUNT(*), 2) AS DOUBLE) AS retention_pct,
       CAST(ROUND(CAST(100 * COUNT(*) FILTER (until_n > 1) AS DECIMAL(20,6)) / COUNT(*), 2) AS DOUBLE) AS repeat_rate_pct
FROM people GROUP BY cohort, months_after
