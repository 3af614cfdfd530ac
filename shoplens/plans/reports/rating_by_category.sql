-- Reference statement for rating_by_category, over the definitions in cleaned_tables.sql.
SELECT p.category, CAST(ROUND(AVG(r.rating), 2) AS DOUBLE) AS avg_rating, COUNT(*) AS review_count
FROM reviews_clean r JOIN products_clean p ON r.product_id = p.product_id GROUP BY p.category
