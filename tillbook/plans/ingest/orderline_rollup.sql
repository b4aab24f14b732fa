-- Unit rows counted per order and product.
SELECT order_id, product_id, count(*)::INTEGER AS quantity
FROM (
    SELECT TRY_CAST(regexp_extract(order_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(product_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS product_id
    FROM stg_orderlines
)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
