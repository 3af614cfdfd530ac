-- Reference statement for high_revenue_low_margin, over the definitions in cleaned_tables.sql.
, pt AS (SELECT product_id, SUM(revenue) AS rev, SUM(profit) AS prof FROM valid_lines GROUP BY product_id),
mg AS (SELECT *, CASE WHEN rev <> 0 THEN CAST(prof AS DOUBLE) * 100 / CAST(rev AS DOUBLE) END AS margin FROM pt),
av AS (SELECT AVG(margin) AS a FROM mg),
top AS (SELECT * FROM mg ORDER BY rev DESC, product_id LIMIT 20)
SELECT top.product_id, p.product_name, p.category, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(margin, 2) AS DOUBLE) AS margin_pct, CAST(ROUND(av.a, 2) AS DOUBLE) AS overall_avg_margin_pct
FROM top CROSS JOIN av LEFT JOIN products_clean p ON top.product_id = p.product_id WHERE margin < av.a
