-- Reference statement for rating_distribution, over the definitions in cleaned_tables.sql.
SELECT rating, COUNT(*) AS reviews, CAST(ROUND(100.0 * (COUNT(*)) / NULLIF((SELECT COUNT(*) FROM reviews_clean), 0), 2) AS DOUBLE) AS pct,
       (SELECT CAST(ROUND(AVG(rating), 2) AS DOUBLE) FROM reviews_clean) AS avg_rating
FROM reviews_clean GROUP BY rating ORDER BY rating
