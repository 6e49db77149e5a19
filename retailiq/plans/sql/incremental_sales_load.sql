-- The latest delivery per (order_id, product_id), ties by the other columns, NULL lowest.
SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST,
                 order_date DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS r
    FROM fact_sales
) WHERE r = 1
