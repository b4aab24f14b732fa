-- Staged products as typed rows.
SELECT TRY_CAST(regexp_extract(product_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS product_id,
    nullif(trim(product_name, ' '), '') AS product_name,
    TRY_CAST(regexp_extract(regexp_replace(price, '[$, ]', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$')
        AS DECIMAL(6, 2)) AS current_price,
    TRY_CAST(regexp_extract(qty_on_hand, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS available_quantity
FROM stg_products
