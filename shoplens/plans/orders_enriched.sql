-- Reference statement for orders_enriched, over the definitions in cleaned_tables.sql.
SELECT order_id, customer_id, order_date, order_status, shipping_date, delivery_date, payment_id,
       revenue, cost, profit, discount_amount, CAST(item_count AS BIGINT) AS item_count, distinct_products,
       CASE WHEN revenue > 0 THEN CAST(ROUND(profit / revenue, 4) AS DOUBLE) ELSE 0 END AS profit_margin,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       strftime(order_date, '%b') AS order_month_name, CAST(week(order_date) AS INTEGER) AS order_week,
       CAST(day(order_date) AS INTEGER) AS order_day, day_of_week, year_month,
       CAST(delivery_days AS INTEGER) AS delivery_days, payment_method, payment_status, shipping_method, shipping_cost,
       city, state, customer_order_count, CAST(customer_order_seq AS INTEGER) AS customer_order_seq,
       is_repeat_customer, is_first_order
FROM orders_enriched
