-- A numbered row for each update that changes a price.
WITH steps AS (
    SELECT *, lag(new_price) OVER in_order AS old_price, row_number() OVER in_order AS step
    FROM (
        SELECT DISTINCT seq, ts, product_id, new_price FROM product_updates
        UNION ALL SELECT NULL, NULL, product_id, current_price FROM pos_product
    )
    WINDOW in_order AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
)
SELECT row_number() OVER (ORDER BY seq) AS history_id, seq, product_id, old_price, new_price,
    coalesce(ts, TIMESTAMP '2025-02-01') AS ts
FROM steps WHERE step > 1 AND old_price IS DISTINCT FROM new_price
