-- Rows written per star table.
SELECT 'dim_customers' AS table_name, count(*) AS rows_written FROM dim_customers
UNION ALL
SELECT 'dim_store' AS table_name, count(*) AS rows_written FROM dim_store
UNION ALL
SELECT 'dim_category' AS table_name, count(*) AS rows_written FROM dim_category
UNION ALL
SELECT 'dim_products' AS table_name, count(*) AS rows_written FROM dim_products
UNION ALL
SELECT 'fact_sales' AS table_name, count(*) AS rows_written FROM fact_sales
UNION ALL
SELECT 'fact_returns' AS table_name, count(*) AS rows_written FROM fact_returns
