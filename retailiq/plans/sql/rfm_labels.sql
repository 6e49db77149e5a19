-- Fixed-threshold recency and spend labels for known customers, as of 2025-01-01.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), base AS (
    SELECT customer_id,
           CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency,
           count(DISTINCT order_id) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
    FROM lines GROUP BY customer_id
)
SELECT b.customer_id, b.recency, b.frequency, b.monetary,
       CASE WHEN b.recency <= 30 THEN 'Recent buyer' WHEN b.recency <= 90 THEN 'Moderate' ELSE 'Lapsed' END
           AS recency_label,
       CASE WHEN b.monetary >= 60000 THEN 'High value' WHEN b.monetary >= 10000 THEN 'Mid value'
            ELSE 'Low value' END AS monetary_label,
       c.customer_name, c.city, c.state
FROM base b JOIN dim_customers c ON c.customer_id = b.customer_id
ORDER BY b.monetary DESC NULLS LAST
