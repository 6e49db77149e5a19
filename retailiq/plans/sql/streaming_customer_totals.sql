-- Per-customer distinct orders, spend and last order date over distinct lines.
WITH first AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount FROM fact_sales
)
SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend,
       max(order_date) AS last_order_date
FROM first GROUP BY customer_id
