-- Every delivered row with the first failed validation check, NULL when accepted.
WITH checked AS (
    SELECT f.*,
           CASE WHEN f.customer_id IS NULL OR f.product_id IS NULL OR f.store_id IS NULL OR f.order_date IS NULL THEN 'missing_key'
                WHEN f.customer_id NOT IN (SELECT customer_id FROM dim_customers) THEN 'unknown_customer'
                WHEN f.product_id NOT IN (SELECT product_id FROM dim_products) THEN 'unknown_product'
                WHEN f.store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store'
                WHEN f.quantity IS NULL OR f.quantity <= 0 THEN 'bad_quantity'
                WHEN f.total_amount IS NULL OR f.total_amount <= 0 THEN 'bad_amount'
           END AS basic
    FROM fact_sales f
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product_id, store_id, order_date, quantity, total_amount ORDER BY loaded_at) AS copy_rank
    FROM checked WHERE basic IS NULL
)
SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, loaded_at, basic AS reject_reason FROM checked WHERE basic IS NOT NULL
UNION ALL
SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, loaded_at, CASE WHEN copy_rank = 1 THEN NULL ELSE 'duplicate' END AS reject_reason FROM ordered
