-- Per repeat customer: orders, gaps and gap statistics in days.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), o AS (
    SELECT l.customer_id, l.order_id, l.order_date
    FROM lines l WHERE l.customer_id IN (SELECT customer_id FROM dim_customers)
    GROUP BY l.customer_id, l.order_id, l.order_date
), s AS (
    SELECT customer_id,
           CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id) AS INTEGER) AS gap
    FROM o
)
SELECT customer_id, count(*) AS orders, count(gap) AS gaps, avg(gap) AS avg_gap_days,
       min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM s GROUP BY customer_id HAVING count(gap) > 0
