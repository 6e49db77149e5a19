-- Revenue and lines per product name within each category, ranked by revenue.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), g AS (
    SELECT p.category_id, k.category_name, p.product_name,
           CAST(sum(l.total_amount) AS DECIMAL(20,2)) AS total_revenue, count(*) AS times_sold
    FROM lines l JOIN dim_products p ON p.product_id = l.product_id
    JOIN dim_category k ON k.category_id = p.category_id
    GROUP BY p.category_id, k.category_name, p.product_name
)
SELECT *, rank() OVER (PARTITION BY category_id ORDER BY total_revenue DESC NULLS LAST) AS rank_in_category
FROM g
