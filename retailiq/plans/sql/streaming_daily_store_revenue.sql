-- Per-store daily revenue from lines arriving within a week of the order day.
WITH first AS (
    SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, min(loaded_at) AS loaded_at FROM fact_sales GROUP BY order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
)
SELECT store_id, order_date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM first
WHERE order_date IS NOT NULL
  AND epoch_us(loaded_at) < CAST(epoch(CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP)) AS BIGINT) * 1000000
GROUP BY store_id, order_date
