-- Per buying customer: cleaned spend, spend in returned orders and the net.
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
), clean AS (
    SELECT * FROM enriched
    WHERE total_amount > 0 AND quantity > 0 AND order_date IS NOT NULL
      AND customer_name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
      AND product_name IS NOT NULL AND category_id IS NOT NULL AND store_city IS NOT NULL
), per_order AS (
    SELECT customer_id, order_id, sum(total_amount) AS rev, order_id IN (SELECT DISTINCT order_id FROM fact_returns WHERE order_id IS NOT NULL) AS returned
    FROM clean GROUP BY customer_id, order_id
)
SELECT customer_id, CAST(sum(rev) AS DECIMAL(20,2)) AS gross_spend,
       CAST(coalesce(sum(rev) FILTER (WHERE returned), 0) AS DECIMAL(20,2)) AS returned_spend,
       CAST(sum(rev) - coalesce(sum(rev) FILTER (WHERE returned), 0) AS DECIMAL(21,2)) AS net_spend,
       count(*) FILTER (WHERE returned) AS returned_orders
FROM per_order GROUP BY customer_id
