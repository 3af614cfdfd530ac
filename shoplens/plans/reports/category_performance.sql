-- Reference statement for category_performance, over the definitions in cleaned_tables.sql.
SELECT category, sub_category, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS profit,
       CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(ROUND(SUM(discount_amount), 2) AS DOUBLE) AS discount_amount,
       CAST(ROUND(100.0 * (SUM(profit)) / NULLIF(SUM(revenue), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM valid_lines WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY category, sub_category
