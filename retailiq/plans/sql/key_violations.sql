-- Key values that are NULL or repeated, per table, rows counted as delivered.
SELECT 'dim_customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS occurrences FROM dim_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_store' AS table_name, CAST(store_id AS BIGINT) AS key_value, count(*) AS occurrences FROM dim_store GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_category' AS table_name, CAST(category_id AS BIGINT) AS key_value, count(*) AS occurrences FROM dim_category GROUP BY category_id HAVING category_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products' AS table_name, CAST(product_id AS BIGINT) AS key_value, count(*) AS occurrences FROM dim_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_sales' AS table_name, CAST(order_id AS BIGINT) AS key_value, count(*) AS occurrences FROM fact_sales GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS key_value, count(*) AS occurrences FROM fact_returns GROUP BY return_id HAVING return_id IS NULL OR count(*) > 1
