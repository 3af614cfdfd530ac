-- Reference statement for customer_revenue_histogram, over the definitions in cleaned_tables.sql.
, x AS (SELECT customer_id, CAST(total_revenue AS DOUBLE) AS v, CAST(ROUND(total_revenue * 100) AS BIGINT) AS cents
        FROM active_customers),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, quantile_cont(cents, 0.98) / 100 AS p98 FROM x),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(50)),
edges AS (SELECT bin, lo + (hi - lo) / 50 * (bin - 1) AS lower,
                 CASE WHEN bin = 50 THEN hi ELSE lo + (hi - lo) / 50 * bin END AS upper, lo, hi, p98 FROM g, b),
assigned AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE (SELECT MAX(e.bin) FROM edges e WHERE e.lower <= x.v) END AS bin
             FROM x, b)
SELECT e.bin, e.lower, e.upper, COUNT(a.bin) AS customers, CAST(e.p98 AS DOUBLE) AS p98
FROM edges e LEFT JOIN assigned a ON a.bin = e.bin GROUP BY e.bin, e.lower, e.upper, e.p98 ORDER BY e.bin
