-- Reference statement for dq_rating_range, over the definitions in cleaned_tables.sql.
SELECT DISTINCT review_id, rating FROM reviews WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
