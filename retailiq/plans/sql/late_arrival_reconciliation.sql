WITH lines AS (
  SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, min(loaded_at) AS loaded_at
  FROM fact_sales GROUP BY ALL
), judged AS (
  SELECT *, coalesce(loaded_at < CAST(order_date + 8 AS TIMESTAMP), false) AS on_time FROM lines
)
SELECT store_id, order_date,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS batch_revenue,
  CAST(sum(total_amount) FILTER (on_time) AS DECIMAL(20,2)) AS on_time_revenue,
  CAST(sum(total_amount) FILTER (NOT on_time) AS DECIMAL(20,2)) AS late_revenue,
  count(*) FILTER (on_time) AS on_time_lines,
  count(*) FILTER (NOT on_time) AS late_lines,
  max(date_diff('day', order_date, CAST(loaded_at AS DATE))) AS max_lag_days
FROM judged GROUP BY store_id, order_date
