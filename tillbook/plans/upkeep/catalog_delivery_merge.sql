-- The catalogue after the sound rows of the staged product file.
WITH valid_products AS (
    SELECT * FROM stg_products
    WHERE TRY_CAST(regexp_extract(product_id, '^ *([0-9]+) *$', 1) AS BIGINT) IS NOT NULL
        AND coalesce(length(trim(product_name, ' ')), 0) <= 128
        AND TRY_CAST(regexp_extract(regexp_replace(price, '[$, ]', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$')
            AS DECIMAL(6, 2)) IS NOT NULL
        AND (nullif(trim(qty_on_hand, ' '), '') IS NULL
            OR TRY_CAST(regexp_extract(qty_on_hand, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NOT NULL)
), clean_products AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(product_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS product_id,
        nullif(trim(product_name, ' '), '') AS product_name,
        TRY_CAST(regexp_extract(regexp_replace(price, '[$, ]', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$')
            AS DECIMAL(6, 2)) AS current_price,
        TRY_CAST(regexp_extract(qty_on_hand, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS available_quantity
    FROM valid_products
), accepted AS (
    SELECT * FROM clean_products QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), new_products AS (
    SELECT * FROM accepted UNION ALL SELECT * FROM pos_product ANTI JOIN accepted USING (product_id)
)
SELECT b.*, a.current_price AS old_price,
    CASE WHEN a.product_id IS NULL THEN 'inserted'
        WHEN a.product_name IS DISTINCT FROM b.product_name OR a.current_price IS DISTINCT FROM b.current_price
            OR a.available_quantity IS DISTINCT FROM b.available_quantity THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM new_products b LEFT JOIN pos_product a ON a.product_id = b.product_id
