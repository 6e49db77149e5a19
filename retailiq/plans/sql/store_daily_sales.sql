-- Revenue and lines per store and order day over all distinct sales lines.
SELECT store_id, order_date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM (SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount FROM fact_sales)
GROUP BY store_id, order_date
