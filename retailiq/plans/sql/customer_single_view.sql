-- Every registered customer with order count, spend, recency and average order value.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), a AS (
    SELECT customer_id, count(DISTINCT order_id) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spent,
           max(order_date) AS last_date
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.city, c.state, c.signup_date,
       coalesce(a.n, 0) AS total_orders, a.spent AS total_spent, a.last_date AS last_purchase_date,
       CAST(DATE '2025-01-01' - a.last_date AS INTEGER) AS days_since_purchase,
       CAST(CAST(sign(a.spent) * ((2 * abs(CAST(a.spent * 100 AS BIGINT)) + a.n) // (2 * a.n)) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(38,2)) AS avg_order_value
FROM dim_customers c LEFT JOIN a ON a.customer_id = c.customer_id
