-- Reference statement for category_share, over the definitions in cleaned_tables.sql.
SELECT category, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS category_revenue,
       CAST(ROUND(100.0 * (SUM(revenue)) / NULLIF((SELECT SUM(revenue) FROM valid_lines), 0), 2) AS DOUBLE) AS pct_of_total_revenue
FROM valid_lines GROUP BY category
