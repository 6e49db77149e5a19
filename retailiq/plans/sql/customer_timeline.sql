-- Signups, orders and returns of every known customer, numbered in date order.
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
    WHERE customer_id IN (SELECT customer_id FROM dim_customers)
), events AS (
    SELECT customer_id, signup_date AS event_date, 'signup' AS event_type, 0 AS kind,
           CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS BIGINT) AS return_id,
           CAST(NULL AS DECIMAL(20,2)) AS amount, CAST(NULL AS VARCHAR) AS reason
    FROM dim_customers
    UNION ALL
    SELECT customer_id, order_date, 'order', 1, order_id, NULL, CAST(sum(total_amount) AS DECIMAL(20,2)), NULL
    FROM lines GROUP BY customer_id, order_id, order_date
    UNION ALL
    SELECT b.customer_id, r.return_date, 'return', 2, r.order_id, r.return_id, NULL, r.reason
    FROM fact_returns r JOIN (SELECT DISTINCT order_id, customer_id FROM lines) b ON b.order_id = r.order_id
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_date NULLS FIRST, kind, order_id NULLS FIRST, return_id NULLS FIRST) AS event_no,
       event_date, event_type, order_id, return_id, amount, reason
FROM events
