-- The catalogue after the last update to each product.
WITH new_products AS (
    SELECT product_id, new_name AS product_name, new_price AS current_price,
        new_quantity AS available_quantity
    FROM product_updates QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
    UNION ALL SELECT * FROM pos_product ANTI JOIN product_updates USING (product_id)
)
SELECT b.*,
    CASE WHEN a.product_id IS NULL THEN 'inserted'
        WHEN a.product_name IS DISTINCT FROM b.product_name OR a.current_price IS DISTINCT FROM b.current_price
            OR a.available_quantity IS DISTINCT FROM b.available_quantity THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM new_products b LEFT JOIN pos_product a ON a.product_id = b.product_id
