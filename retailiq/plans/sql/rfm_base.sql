-- Raw per-customer recency, frequency and spend from the fact table, as of 2025-01-01.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
)
SELECT customer_id,
       max(order_date) AS last_purchase,
       CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency,
       count(DISTINCT order_id) AS frequency,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
FROM lines
GROUP BY customer_id
