-- Repeated or missing ids, and zips with more than one city.
WITH raw_keys AS (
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
)
SELECT table_name, id AS key_value, count(*) AS n_rows FROM ids GROUP BY ALL HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'city', zip, count(*) FROM cities GROUP BY zip HAVING count(*) > 1
