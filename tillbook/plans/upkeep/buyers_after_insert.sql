-- Buyer lists after the feed's inserts.
WITH added AS (
    SELECT order_id, product_id FROM orderline_changes
    SEMI JOIN pos_order USING (order_id) SEMI JOIN pos_product USING (product_id)
    WHERE op = 'insert'
), new_lines AS (
    SELECT order_id, product_id FROM pos_orderline UNION SELECT * FROM added
), buyers AS (
    SELECT DISTINCT product_id, customer_id, customer_id || ' ' || first_name || ' ' || last_name AS label
    FROM new_lines JOIN pos_order USING (order_id) JOIN pos_customer USING (customer_id)
)
SELECT product_id, product_name,
    coalesce(string_agg(label, ', ' ORDER BY customer_id), '') AS customers,
    product_id IN (SELECT product_id FROM added) AS touched
FROM pos_product LEFT JOIN buyers USING (product_id)
GROUP BY product_id, product_name
