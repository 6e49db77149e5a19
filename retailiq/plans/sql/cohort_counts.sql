-- Distinct buyers per cohort month and month offset.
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
), cohorts AS (
    SELECT customer_id, min(order_date) AS first_purchase_date,
           CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM clean GROUP BY customer_id
), tagged AS (
    SELECT c.*, k.cohort_month,
           CAST((year(c.order_date) * 12 + month(c.order_date)) - (year(k.cohort_month) * 12 + month(k.cohort_month)) AS INTEGER)
               AS months_since_join
    FROM clean c JOIN cohorts k ON k.customer_id = c.customer_id
), counts AS (
    SELECT cohort_month, months_since_join, count(DISTINCT customer_id) AS num_customers
    FROM tagged GROUP BY cohort_month, months_since_join
), retention AS (
    SELECT c.*, round_even(CAST(c.num_customers AS DOUBLE) / z.num_customers * 1000, 0) / 1000 * 100 AS retention_pct
    FROM counts c JOIN counts z ON z.cohort_month = c.cohort_month AND z.months_since_join = 0
)
SELECT cohort_month, months_since_join, num_customers FROM counts
