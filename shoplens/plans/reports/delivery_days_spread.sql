-- Reference statement for delivery_days_spread, over the definitions in cleaned_tables.sql.
, x AS (SELECT s.shipping_method, o.delivery_days AS d FROM shipping_clean s JOIN orders_enriched o ON s.order_id = o.order_id
           WHERE o.delivery_days IS NOT NULL),
q AS (SELECT shipping_method, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS med, quantile_cont(d, 0.75) AS q3
      FROM x GROUP BY shipping_method)
SELECT x.shipping_method, COUNT(*) AS n, CAST(ANY_VALUE(q1) AS DOUBLE) AS q1, CAST(ANY_VALUE(med) AS DOUBLE) AS median,
       CAST(ANY_VALUE(q3) AS DOUBLE) AS q3,
       CAST(MIN(d) FILTER (WHERE d >= q1 - 1.5 * (q3 - q1)) AS INTEGER) AS low,
       CAST(MAX(d) FILTER (WHERE d <= q3 + 1.5 * (q3 - q1)) AS INTEGER) AS high,
       COUNT(*) FILTER (WHERE d < q1 - 1.5 * (q3 - q1) OR d > q3 + 1.5 * (q3 - q1)) AS outliers
FROM x JOIN q ON x.shipping_method IS NOT DISTINCT FROM q.shipping_method GROUP BY x.shipping_method
