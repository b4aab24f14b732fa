-- Order lines after the last valid change to each.
WITH deciding AS (
    SELECT * FROM orderline_changes
    SEMI JOIN pos_order USING (order_id) SEMI JOIN pos_product USING (product_id)
    WHERE op IN ('insert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY seq DESC) = 1
)
SELECT order_id, product_id, quantity, seq AS last_seq FROM deciding WHERE op = 'insert'
UNION ALL SELECT *, NULL FROM pos_orderline ANTI JOIN deciding USING (order_id, product_id)
