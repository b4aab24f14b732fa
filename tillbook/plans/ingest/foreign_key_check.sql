-- Ids that orders or lines name but no staged row holds.
WITH raw_keys AS (
    SELECT 'customer' AS table_name, 'customer_id' AS column_name, customer_id AS text FROM stg_customers
    UNION ALL SELECT 'product', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'orders', 'order_id', order_id FROM stg_orders
), ids AS (
    SELECT table_name, column_name, TRY_CAST(regexp_extract(text, '^ *([0-9]+) *$', 1) AS BIGINT) AS id
    FROM raw_keys
), lines AS (
    SELECT order_id, product_id, count(*)::INTEGER AS quantity
    FROM (
        SELECT TRY_CAST(regexp_extract(order_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS order_id,
            TRY_CAST(regexp_extract(product_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS product_id
        FROM stg_orderlines
    )
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), mentions AS (
    SELECT 'orders' AS table_name, 'customer_id' AS column_name,
        TRY_CAST(regexp_extract(customer_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS id, 1 AS n
    FROM stg_orders
    UNION ALL SELECT 'orderline', 'order_id', order_id, quantity FROM lines
    UNION ALL SELECT 'orderline', 'product_id', product_id, quantity FROM lines
)
SELECT table_name, column_name, id AS missing_id, sum(n)::BIGINT AS n_rows
FROM mentions ANTI JOIN ids USING (column_name, id)
WHERE id IS NOT NULL
GROUP BY ALL
