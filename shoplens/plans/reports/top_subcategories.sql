-- Reference statement for top_subcategories, over the definitions in cleaned_tables.sql.
SELECT category, sub_category, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS profit,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM valid_lines GROUP BY category, sub_category ORDER BY SUM(revenue) DESC, category NULLS FIRST, sub_category NULLS FIRST LIMIT 15
