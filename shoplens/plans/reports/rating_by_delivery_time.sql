-- Reference statement for rating_by_delivery_time, over the definitions in cleaned_tables.sql.
, j AS (SELECT r.rating, o.delivery_days AS d FROM reviews_clean r JOIN orders_enriched o ON r.order_id = o.order_id
           WHERE o.delivery_days IS NOT NULL)
SELECT CASE WHEN d <= 3 THEN '0-3 days' WHEN d <= 5 THEN '4-5 days' WHEN d <= 7 THEN '6-7 days' WHEN d <= 10 THEN '8-10 days' ELSE '10+ days' END AS delivery_bucket,
       CAST(CASE WHEN d <= 3 THEN 1 WHEN d <= 5 THEN 2 WHEN d <= 7 THEN 3 WHEN d <= 10 THEN 4 ELSE 5 END AS INTEGER) AS bucket_order,
       CAST(ROUND(AVG(rating), 2) AS DOUBLE) AS avg_rating, COUNT(*) AS review_count
FROM j GROUP BY 1, 2 ORDER BY 2
