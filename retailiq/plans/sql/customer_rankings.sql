-- Spend and order-count ranks per customer name.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), g AS (
    SELECT c.customer_name, CAST(sum(l.total_amount) AS DECIMAL(20,2)) AS total_spent,
           count(DISTINCT l.order_id) AS total_orders
    FROM lines l JOIN dim_customers c ON c.customer_id = l.customer_id
    GROUP BY c.customer_name
)
SELECT customer_name, total_spent, total_orders,
       rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS spend_rank,
       dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS spend_dense_rank,
       rank() OVER (ORDER BY total_orders DESC) AS frequency_rank
FROM g
