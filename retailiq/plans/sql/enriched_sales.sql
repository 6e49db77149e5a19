-- Sales lines (repeats collapsed) with customer, product and store attributes.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
)
SELECT l.order_id, l.customer_id, l.order_date, l.total_amount, l.quantity,
       c.customer_name, c.city, c.state, p.product_name, p.category_id, s.store_city
FROM lines l
JOIN dim_customers c ON c.customer_id = l.customer_id
JOIN dim_products p ON p.product_id = l.product_id
JOIN dim_store s ON s.store_id = l.store_id
