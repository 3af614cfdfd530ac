-- Reference statement for clean_reviews, over the definitions in cleaned_tables.sql.
SELECT * FROM reviews_clean
