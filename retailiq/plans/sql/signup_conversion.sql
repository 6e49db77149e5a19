WITH firsts AS (
  SELECT customer_id, min(order_date) AS first_order FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
  count(*) AS customers,
  count(f.customer_id) AS buyers,
  count(f.customer_id) / count(*) AS conversion,
  median(date_diff('day', c.signup_date, f.first_order)) AS median_days_to_first
FROM dim_customers c LEFT JOIN firsts f USING (customer_id) GROUP BY 1
