-- Equal-width five-bin scores of recency, frequency and spend, as of 2025-01-01.
WITH base AS (
WITH lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
    FROM fact_sales
), clean AS (
    SELECT l.order_id, l.customer_id, l.order_date, l.total_amount
    FROM lines l
    JOIN dim_customers c ON c.customer_id = l.customer_id
    JOIN dim_products p ON p.product_id = l.product_id
    JOIN dim_store s ON s.store_id = l.store_id
    WHERE l.total_amount > 0 AND l.quantity > 0 AND l.order_date IS NOT NULL
      AND c.customer_name IS NOT NULL AND c.city IS NOT NULL AND c.state IS NOT NULL
      AND p.product_name IS NOT NULL AND p.category_id IS NOT NULL AND s.store_city IS NOT NULL
)
SELECT customer_id,
       CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS Recency,
       count(DISTINCT order_id) AS Frequency,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS Monetary
FROM clean GROUP BY customer_id
), r AS (
    SELECT min(Recency) AS r_lo, max(Recency) AS r_hi, min(Frequency) AS f_lo, max(Frequency) AS f_hi,
           CAST(min(Monetary) * 100 AS BIGINT) AS m_lo, CAST(max(Monetary) * 100 AS BIGINT) AS m_hi
    FROM base
)
SELECT customer_id,
       CAST(CASE WHEN r_hi = r_lo THEN 3 ELSE greatest(1, (5 * (Recency - r_lo) + (r_hi - r_lo) - 1) // (r_hi - r_lo)) END AS INTEGER) AS recency_bin,
       CAST(CASE WHEN f_hi = f_lo THEN 3 ELSE greatest(1, (5 * (Frequency - f_lo) + (f_hi - f_lo) - 1) // (f_hi - f_lo)) END AS INTEGER) AS frequency_bin,
       CAST(CASE WHEN m_hi = m_lo THEN 3 ELSE greatest(1, (5 * (CAST(Monetary * 100 AS BIGINT) - m_lo) + (m_hi - m_lo) - 1) // (m_hi - m_lo)) END AS INTEGER) AS monetary_bin
FROM base, r
