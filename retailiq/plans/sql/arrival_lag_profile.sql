-- Rows per arrival-lag bucket and their share of all rows.
WITH b AS (
    SELECT CASE WHEN order_date IS NULL THEN 'no_date'
                WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date < 0 THEN 'negative'
                WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date <= 1 THEN '0-1'
                WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date <= 7 THEN '2-7'
                WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date <= 30 THEN '8-30'
                WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date <= 120 THEN '31-120'
                ELSE 'over_120' END AS bucket
    FROM fact_sales
)
SELECT bucket, count(*) AS rows, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM fact_sales) AS share
FROM b GROUP BY bucket
