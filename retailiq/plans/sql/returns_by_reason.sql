-- Return counts per normalised reason.
WITH k AS (
    SELECT CASE WHEN reason IS NULL OR trim(regexp_replace(reason, '\s+', ' ', 'g')) = '' THEN 'unknown'
                ELSE lower(trim(regexp_replace(reason, '\s+', ' ', 'g'))) END AS reason_key,
           order_id
    FROM fact_returns
)
SELECT reason_key, count(*) AS returns, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM fact_sales WHERE order_id IS NOT NULL)) AS matched_orders
FROM k GROUP BY reason_key
