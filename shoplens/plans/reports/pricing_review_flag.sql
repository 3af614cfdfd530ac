-- Reference statement for pricing_review_flag, over the definitions in cleaned_tables.sql.
, cp AS (SELECT category, sub_category, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(100.0 * (SUM(profit)) / NULLIF(SUM(revenue), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM valid_lines WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY category, sub_category)
SELECT category, sub_category, revenue, profit_margin_pct, revenue / NULLIF((SELECT SUM(revenue) FROM cp), 0) AS revenue_share,
       CASE WHEN revenue / NULLIF((SELECT SUM(revenue) FROM cp), 0) > 0.05 AND profit_margin_pct < 30 THEN 'Review Pricing' ELSE 'OK' END AS flag
FROM cp
