-- At-risk and churn-risk profiles ranked by projected value, as of 2025-01-01.
WITH profiles AS (
WITH scores AS (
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
), base AS (
    SELECT customer_id,
           CAST(DATE '2025-01-01' - max(order_date) AS BIGINT) AS Recency,
           count(DISTINCT order_id) AS Frequency,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS Monetary
    FROM clean GROUP BY customer_id
), n AS (
    SELECT count(*) AS N, min(Recency) AS r_lo, max(Recency) AS r_hi,
           CAST(min(Monetary) * 100 AS BIGINT) AS m_lo, CAST(max(Monetary) * 100 AS BIGINT) AS m_hi
    FROM base
), k AS (
    SELECT range AS k FROM range(0, 5)
), r_pos AS (
    SELECT Recency AS v, row_number() OVER (ORDER BY Recency) - 1 AS pos FROM base
), m_pos AS (
    SELECT Monetary AS v, row_number() OVER (ORDER BY Monetary) - 1 AS pos FROM base
), r_collide AS (
    SELECT coalesce(bool_or(a.v = b.v), false) AS c
    FROM k, n, r_pos a, r_pos b
    WHERE a.pos = ((n.N - 1) * k.k) // 5 AND b.pos = ((n.N - 1) * (k.k + 1) + 4) // 5
), m_collide AS (
    SELECT coalesce(bool_or(a.v = b.v), false) AS c
    FROM k, n, m_pos a, m_pos b
    WHERE a.pos = ((n.N - 1) * k.k) // 5 AND b.pos = ((n.N - 1) * (k.k + 1) + 4) // 5
), f_collide AS (
    SELECT coalesce(bool_or(((n.N - 1) * k.k) // 5 = ((n.N - 1) * (k.k + 1) + 4) // 5), false) AS c
    FROM k, n
), ranked AS (
    SELECT b.*,
           rank() OVER (ORDER BY Recency) AS r_rank,
           rank() OVER (ORDER BY Monetary) AS m_rank,
           row_number() OVER (ORDER BY Frequency, customer_id) AS f_pos,
           CAST(Monetary * 100 AS BIGINT) AS cents
    FROM base b
), binned AS (
    SELECT customer_id, Recency, Frequency, Monetary,
           CASE WHEN n.N = 1 OR n.r_lo = n.r_hi THEN 3
                WHEN rc.c THEN greatest(1, (5 * (Recency - n.r_lo) + (n.r_hi - n.r_lo) - 1) // (n.r_hi - n.r_lo))
                ELSE greatest(1, (5 * (r_rank - 1) + n.N - 2) // (n.N - 1)) END AS r_bin,
           CASE WHEN n.N = 1 THEN 3
                WHEN fc.c THEN greatest(1, (5 * (f_pos - 1) + (n.N - 1) - 1) // (n.N - 1))
                ELSE greatest(1, (5 * (f_pos - 1) + n.N - 2) // (n.N - 1)) END AS f_bin,
           CASE WHEN n.N = 1 OR n.m_lo = n.m_hi THEN 3
                WHEN mc.c THEN greatest(1, (5 * (cents - n.m_lo) + (n.m_hi - n.m_lo) - 1) // (n.m_hi - n.m_lo))
                ELSE greatest(1, (5 * (m_rank - 1) + n.N - 2) // (n.N - 1)) END AS m_bin
    FROM ranked, n, r_collide rc, m_collide mc, f_collide fc
)
SELECT customer_id, CAST(Recency AS INTEGER) AS Recency, Frequency, Monetary,
       CAST(6 - r_bin AS INTEGER) AS R, CAST(f_bin AS INTEGER) AS F, CAST(m_bin AS INTEGER) AS M,
       CAST(6 - r_bin AS VARCHAR) || CAST(f_bin AS VARCHAR) || CAST(m_bin AS VARCHAR) AS RFM_Score,
       CAST(6 - r_bin + f_bin + m_bin AS INTEGER) AS RFM_Total
FROM binned
)
SELECT s.customer_id, s.Recency, s.Frequency, s.Monetary, s.R, s.F, s.M, s.RFM_Score, s.RFM_Total,
       CASE WHEN s.R >= 4 AND s.F >= 4 THEN 'Champions'
            WHEN s.R >= 3 AND s.F >= 3 THEN 'Loyal Customers'
            WHEN s.R >= 4 AND s.F <= 2 THEN 'New Customers'
            WHEN s.R <= 2 AND s.F >= 3 THEN 'At Risk'
            WHEN s.R <= 2 AND s.F <= 2 THEN 'Churn Risk'
            ELSE 'Average' END AS Segment,
       CAST(s.Monetary * s.Frequency AS DECIMAL(38,2)) AS CLV_Basic,
       CAST(s.Monetary AS DOUBLE) / s.Frequency AS avg_order_value,
       CAST(s.Monetary * 12 AS DECIMAL(38,2)) AS CLV_Projected,
       c.customer_name, c.city, c.state
FROM scores s JOIN dim_customers c ON c.customer_id = s.customer_id
)
SELECT customer_id, customer_name, city, Segment, Recency, Frequency, Monetary, CLV_Projected,
       rank() OVER (ORDER BY CLV_Projected DESC) AS value_rank
FROM profiles WHERE Segment IN ('At Risk', 'Churn Risk')
