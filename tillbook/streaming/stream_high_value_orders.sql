-- Edited orders that end above 9000.
WITH deciding AS (
    SELECT * FROM orderline_changes
    SEMI JOIN pos_order USING (order_id) SEMI JOIN pos_product USING (product_id)
    WHERE op IN ('insert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY seq DESC) = 1
), new_lines AS (
    SELECT order_id, product_id, quantity, seq AS last_seq FROM deciding WHERE op = 'insert'
    UNION ALL SELECT *, NULL FROM pos_orderline ANTI JOIN deciding USING (order_id, product_id)
), totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
), new_totals AS (
    SELECT order_id, coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS total_after
    FROM new_lines JOIN pos_product USING (product_id) GROUP BY ALL
)
SELECT order_id, customer_id, order_total AS total_before, total_after, last_seq
FROM totals JOIN new_totals USING (order_id)
JOIN (SELECT order_id, max(seq) AS last_seq FROM deciding GROUP BY ALL) USING (order_id)
WHERE total_after > 9000
