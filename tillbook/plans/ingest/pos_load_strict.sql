-- Cleaned rows and errors per table, and whether the delivery may be published.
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
), raw_keys AS (
    SELECT 'customer' AS table_name, 'customer_id' AS column_name, customer_id AS text FROM stg_customers
    UNION ALL SELECT 'product', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'orders', 'order_id', order_id FROM stg_orders
), ids AS (
    SELECT table_name, column_name, TRY_CAST(regexp_extract(text, '^ *([0-9]+) *$', 1) AS BIGINT) AS id
    FROM raw_keys
), cities AS (
    SELECT DISTINCT * FROM (
        SELECT TRY_CAST(regexp_extract(lpad(nullif(trim(zip, ' '), ''), 5, '0'), '^[0-9]{5}$') AS BIGINT) AS zip,
            nullif(trim(city, ' '), '') AS city, nullif(trim(state, ' '), '') AS state
        FROM stg_customers
    ) WHERE zip IS NOT NULL
), lines AS (
    SELECT order_id, product_id, count(*)::INTEGER AS quantity
    FROM (
        SELECT TRY_CAST(regexp_extract(order_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS order_id,
            TRY_CAST(regexp_extract(product_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS product_id
        FROM stg_orderlines
    )
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), mentions AS (
    SELECT 'orders' AS table_name, 'customer_id' AS column_name,
        TRY_CAST(regexp_extract(customer_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS id, 1 AS n
    FROM stg_orders
    UNION ALL SELECT 'orderline', 'order_id', order_id, quantity FROM lines
    UNION ALL SELECT 'orderline', 'product_id', product_id, quantity FROM lines
), repeated AS (
    SELECT table_name, id AS key_value, count(*) AS n_rows FROM ids GROUP BY ALL HAVING count(*) > 1 OR id IS NULL
    UNION ALL SELECT 'city', zip, count(*) FROM cities GROUP BY zip HAVING count(*) > 1
), dangling AS (
    SELECT table_name, column_name, id AS missing_id, sum(n)::BIGINT AS n_rows
    FROM mentions ANTI JOIN ids USING (column_name, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT table_name, count(*) AS cleaned_rows FROM ids GROUP BY ALL
    UNION ALL SELECT 'city', count(*) FROM cities
    UNION ALL SELECT 'orderline', count(*) FROM lines
), counted AS (
    SELECT *,
        (SELECT count(reason) FROM judged WHERE judged.table_name = sizes.table_name) AS domain_errors,
        (SELECT count(*) FROM repeated WHERE repeated.table_name = sizes.table_name) AS key_errors,
        (SELECT count(*) FROM dangling WHERE dangling.table_name = sizes.table_name) AS reference_errors
    FROM sizes
)
SELECT *, sum(domain_errors + key_errors + reference_errors) OVER () = 0 AS published FROM counted
