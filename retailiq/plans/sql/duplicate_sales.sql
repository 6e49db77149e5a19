-- Sales lines delivered more than once, with copy counts and arrival range.
SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, count(*) AS copies, count(DISTINCT loaded_at) AS distinct_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fact_sales GROUP BY order_id, customer_id, product_id, store_id, order_date, quantity, total_amount HAVING count(*) > 1
