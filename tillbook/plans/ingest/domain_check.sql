-- Staged fields that their typed column cannot hold.
WITH cells AS (
    SELECT 'customer' AS table_name, *
    FROM stg_customers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product', *
    FROM stg_products UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', *
    FROM stg_orders UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orderline', *
    FROM (FROM stg_orderlines WHERE trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> '')
        UNPIVOT (raw_value FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT table_name, column_name, raw_value, CASE
        WHEN ends_with(column_name, '_id') AND TRY_CAST(regexp_extract(text, '^[0-9]+$') AS BIGINT) IS NULL
            THEN 'bad_id'
        WHEN length(text) > (MAP {'first_name': 32, 'last_name': 30, 'city': 32, 'state': 4, 'address1': 100,
            'address2': 50, 'email': 128, 'product_name': 128})[column_name] THEN 'too_long'
        WHEN column_name = 'zip' AND regexp_matches(left(text, 5), '[^0-9]') THEN 'bad_zip'
        WHEN column_name = 'price' AND TRY_CAST(regexp_extract(regexp_replace(text, '[$, ]', '', 'g'),
            '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(6, 2)) IS NULL THEN 'bad_price'
        WHEN column_name = 'qty_on_hand' AND text <> ''
            AND TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+$') AS INTEGER) IS NULL THEN 'bad_quantity'
        END AS reason
    FROM (SELECT *, coalesce(trim(raw_value, ' '), '') AS text FROM cells)
)
SELECT * FROM judged WHERE reason IS NOT NULL
