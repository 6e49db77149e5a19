-- Rows whose key is NULL or matches no parent, per relationship.
SELECT 'sales.customer_id' AS check_name,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.customer_id IS NULL) AS null_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM fact_sales c
UNION ALL
SELECT 'sales.product_id' AS check_name,
       count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.product_id IS NULL) AS null_rows,
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM fact_sales c
UNION ALL
SELECT 'sales.store_id' AS check_name,
       count(*) FILTER (WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.store_id IS NULL) AS null_rows,
       count(DISTINCT c.store_id) FILTER (WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS orphan_keys
FROM fact_sales c
UNION ALL
SELECT 'products.category_id' AS check_name,
       count(*) FILTER (WHERE c.category_id IS NOT NULL AND c.category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.category_id IS NULL) AS null_rows,
       count(DISTINCT c.category_id) FILTER (WHERE c.category_id IS NOT NULL AND c.category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)) AS orphan_keys
FROM dim_products c
UNION ALL
SELECT 'returns.order_id' AS check_name,
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM fact_sales WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.order_id IS NULL) AS null_rows,
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM fact_sales WHERE order_id IS NOT NULL)) AS orphan_keys
FROM fact_returns c
