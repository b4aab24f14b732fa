-- Line changes that break a key or reference, or delete nothing.
WITH replayed AS (
    SELECT seq, op, order_id, product_id,
        coalesce(lag(op) OVER (PARTITION BY order_id, product_id, op IN ('insert', 'delete') ORDER BY seq)
            = 'insert', was_loaded, false) AS present
    FROM (SELECT DISTINCT * FROM orderline_changes)
    LEFT JOIN (SELECT *, true AS was_loaded FROM pos_orderline) USING (order_id, product_id)
), judged AS (
    SELECT seq, op, order_id, product_id, CASE
        WHEN op NOT IN ('insert', 'delete') THEN 'bad_op'
        WHEN order_id NOT IN (SELECT order_id FROM pos_order) THEN 'unknown_order'
        WHEN product_id NOT IN (SELECT product_id FROM pos_product) THEN 'unknown_product'
        WHEN op = 'insert' AND present THEN 'duplicate_line'
        WHEN op = 'delete' AND NOT present THEN 'missing_line'
        END AS problem
    FROM replayed
)
SELECT * FROM judged WHERE problem IS NOT NULL
