-- Orders per known customer with the neighbouring orders' amounts and the gap in days.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), o AS (
    SELECT l.customer_id, l.order_id, l.order_date, CAST(sum(l.total_amount) AS DECIMAL(20,2)) AS total_amount
    FROM lines l WHERE l.customer_id IN (SELECT customer_id FROM dim_customers)
    GROUP BY l.customer_id, l.order_id, l.order_date
)
SELECT o.customer_id, c.customer_name, o.order_id, o.order_date, o.total_amount,
       lag(o.total_amount) OVER w AS previous_order_amount,
       lead(o.total_amount) OVER w AS next_order_amount,
       CAST(o.order_date - lag(o.order_date) OVER w AS INTEGER) AS days_since_last_order
FROM o JOIN dim_customers c ON c.customer_id = o.customer_id
WINDOW w AS (PARTITION BY o.customer_id ORDER BY o.order_date ASC NULLS FIRST, o.order_id)
