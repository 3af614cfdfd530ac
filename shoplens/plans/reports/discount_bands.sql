-- Reference statement for discount_bands, over the definitions in cleaned_tables.sql.
SELECT CASE WHEN discount = 0 THEN '0% (no discount)' WHEN discount <= 0.10 THEN '1-10%'
            WHEN discount <= 0.20 THEN '11-20%' WHEN discount <= 0.30 THEN '21-30%' ELSE '30%+' END AS discount_band,
       COUNT(*) AS line_items, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS profit,
       CAST(ROUND(100.0 * (SUM(profit)) / NULLIF(SUM(revenue), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM valid_lines GROUP BY 1 ORDER BY 1
