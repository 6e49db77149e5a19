-- The first five enriched rows ordered by all columns, NULLs first.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), enriched AS (
    SELECT l.order_id, l.customer_id, l.order_date, l.total_amount, l.quantity,
           c.customer_name, c.city, c.state, p.product_name, p.category_id, s.store_city
    FROM lines l
    JOIN dim_customers c ON c.customer_id = l.customer_id
    JOIN dim_products p ON p.product_id = l.product_id
    JOIN dim_store s ON s.store_id = l.store_id
)
SELECT * FROM enriched ORDER BY order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST, total_amount ASC NULLS FIRST, quantity ASC NULLS FIRST, customer_name ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, store_city ASC NULLS FIRST
LIMIT 5
