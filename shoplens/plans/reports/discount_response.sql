-- Reference statement for discount_response, over the definitions in cleaned_tables.sql.
, sold AS (
  SELECT i.product_id, o.year_month, i.discount, COALESCE(i.quantity, 0) AS units
  FROM valid_lines i JOIN valid_orders o ON i.order_id = o.order_id WHERE o.order_date IS NOT NULL),
totals AS (SELECT year_month, SUM(units) AS total FROM sold GROUP BY year_month HAVING SUM(units) <> 0),
monthly AS (
  SELECT product_id, s.year_month, CAST(ROUND(CAST(SUM(discount) AS DECIMAL(24,10)) / COUNT(*), 6) AS DOUBLE) AS d,
         100.0 * CAST(SUM(units) AS DOUBLE) / MAX(total) AS u
  FROM sold s JOIN totals t ON s.year_month = t.year_month GROUP BY product_id, s.year_month),
slopes AS (
  SELECT product_id, CAST(COUNT(*) AS INTEGER) AS months, CASE WHEN MIN(d) < MAX(d) THEN regr_slope(u, d) END AS volume_effect
  FROM monthly GROUP BY product_id)
SELECT s.product_id, COUNT(*) AS line_items,
       CAST(ROUND(CAST(100 * COUNT(*) FILTER (discount >= 0.2) AS DECIMAL(20,6)) / COUNT(*), 2) AS DOUBLE) AS deep_discount_pct,
       COALESCE(ANY_VALUE(months), 0) AS months, ANY_VALUE(volume_effect) AS volume_effect
FROM sold s LEFT JOIN slopes USING (product_id) GROUP BY s.product_id
