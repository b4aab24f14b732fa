-- The catalogue after the last update to each product.
SELECT product_id, new_name AS product_name, new_price AS current_price, new_quantity AS available_quantity,
    seq AS last_seq
FROM product_updates QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
UNION ALL SELECT *, NULL FROM pos_product ANTI JOIN product_updates USING (product_id)
