-- Enriched lines with positive amount and quantity and no NULL in any column.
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
SELECT * FROM enriched
WHERE total_amount > 0 AND quantity > 0
  AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND total_amount IS NOT NULL AND quantity IS NOT NULL AND customer_name IS NOT NULL
  AND city IS NOT NULL AND state IS NOT NULL AND product_name IS NOT NULL
  AND category_id IS NOT NULL AND store_city IS NOT NULL
