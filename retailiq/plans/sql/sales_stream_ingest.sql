-- Each distinct sales line once, with its earliest arrival.
SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, min(loaded_at) AS loaded_at FROM fact_sales GROUP BY order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
