-- Missing values per column of the enriched frame, with the row count.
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
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_count, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'store_city' AS column_name, count(*) FILTER (WHERE store_city IS NULL) AS null_count, count(*) AS row_count FROM enriched
