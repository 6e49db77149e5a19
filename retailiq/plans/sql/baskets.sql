-- The distinct product names of each cleaned order, sorted.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), clean AS (
    SELECT l.order_id, l.customer_id, l.order_date, l.total_amount, l.quantity,
           c.customer_name, c.city, c.state, p.product_name, p.category_id, s.store_city
    FROM lines l
    JOIN dim_customers c ON c.customer_id = l.customer_id
    JOIN dim_products p ON p.product_id = l.product_id
    JOIN dim_store s ON s.store_id = l.store_id
    WHERE l.total_amount > 0 AND l.quantity > 0 AND l.order_date IS NOT NULL
      AND c.customer_name IS NOT NULL AND c.city IS NOT NULL AND c.state IS NOT NULL
      AND p.product_name IS NOT NULL AND p.category_id IS NOT NULL AND s.store_city IS NOT NULL
)
SELECT order_id, list_sort(list(DISTINCT product_name)) AS items FROM clean GROUP BY order_id
