-- Buyer lists after the last valid change to each line.
WITH deciding AS (
    SELECT * FROM orderline_changes
    SEMI JOIN pos_order USING (order_id) SEMI JOIN pos_product USING (product_id)
    WHERE op IN ('insert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY seq DESC) = 1
), new_lines AS (
    SELECT order_id, product_id, quantity, seq AS last_seq FROM deciding WHERE op = 'insert'
    UNION ALL SELECT *, NULL FROM pos_orderline ANTI JOIN deciding USING (order_id, product_id)
), buyers AS (
    SELECT DISTINCT product_id, customer_id, customer_id || ' ' || first_name || ' ' || last_name AS label
    FROM new_lines JOIN pos_order USING (order_id) JOIN pos_customer USING (customer_id)
)
SELECT product_id, product_name,
    coalesce(string_agg(label, ', ' ORDER BY customer_id), '') AS customers
FROM pos_product LEFT JOIN buyers USING (product_id)
GROUP BY product_id, product_name
