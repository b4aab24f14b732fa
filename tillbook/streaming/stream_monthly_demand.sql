-- Demand per month and product after the last valid change to each line.
WITH deciding AS (
    SELECT * FROM orderline_changes
    SEMI JOIN pos_order USING (order_id) SEMI JOIN pos_product USING (product_id)
    WHERE op IN ('insert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY seq DESC) = 1
), new_lines AS (
    SELECT order_id, product_id, quantity, seq AS last_seq FROM deciding WHERE op = 'insert'
    UNION ALL SELECT *, NULL FROM pos_orderline ANTI JOIN deciding USING (order_id, product_id)
)
SELECT strftime(date_placed, '%Y-%m') AS month, product_id, count(*) AS n_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS revenue
FROM new_lines JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
WHERE date_placed IS NOT NULL
GROUP BY ALL
