-- Customers with an order whose total or items differ after both feeds.
WITH new_products AS (
    SELECT product_id, new_name AS product_name, new_price AS current_price,
        new_quantity AS available_quantity
    FROM product_updates QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
    UNION ALL SELECT * FROM pos_product ANTI JOIN product_updates USING (product_id)
), deciding AS (
    SELECT * FROM orderline_changes
    SEMI JOIN pos_order USING (order_id) SEMI JOIN new_products USING (product_id)
    WHERE op IN ('insert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY seq DESC) = 1
), new_lines AS (
    SELECT order_id, product_id, quantity, seq AS last_seq FROM deciding WHERE op = 'insert'
    UNION ALL SELECT *, NULL FROM pos_orderline ANTI JOIN deciding USING (order_id, product_id)
), old_orders AS (
    SELECT order_id, customer_id, coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS total,
        list((product_id, quantity, product_name) ORDER BY product_id) AS items
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY order_id, customer_id
), new_orders AS (
    SELECT order_id, customer_id, coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS total,
        list((product_id, quantity, product_name) ORDER BY product_id) AS items
    FROM pos_order LEFT JOIN new_lines USING (order_id) LEFT JOIN new_products USING (product_id)
    GROUP BY order_id, customer_id
)
SELECT customer_id, count(*) FILTER (a.total <> b.total OR a.items IS DISTINCT FROM b.items) AS changed_orders,
    sum(a.total)::DECIMAL(18, 2) AS total_before, sum(b.total)::DECIMAL(18, 2) AS total_after
FROM old_orders a JOIN new_orders b USING (order_id, customer_id)
GROUP BY customer_id HAVING changed_orders > 0
