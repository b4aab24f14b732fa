-- Products that are new, or renamed without any line change to refresh their summary row.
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
)
SELECT b.product_id, if(a.product_id IS NULL, 'missing', 'stale_name') AS issue,
    a.product_name AS stored_name, b.product_name AS current_name
FROM new_products b LEFT JOIN pos_product a ON a.product_id = b.product_id
WHERE a.product_id IS NULL OR (
    a.product_name IS DISTINCT FROM b.product_name AND b.product_id NOT IN (SELECT product_id FROM deciding)
)
