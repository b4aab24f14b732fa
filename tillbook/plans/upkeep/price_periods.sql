-- The periods in which each price held.
WITH steps AS (
    SELECT *, lag(new_price) OVER in_order AS old_price, row_number() OVER in_order AS step
    FROM (
        SELECT DISTINCT seq, ts, product_id, new_price FROM product_updates
        UNION ALL SELECT NULL, NULL, product_id, current_price FROM pos_product
    )
    WINDOW in_order AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
)
SELECT product_id, row_number() OVER periods AS period_no, new_price AS price, seq AS from_seq, ts AS from_ts,
    lead(seq) OVER periods AS to_seq
FROM steps WHERE step = 1 OR old_price IS DISTINCT FROM new_price
WINDOW periods AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
