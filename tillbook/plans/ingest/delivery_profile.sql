-- Nulls, blanks, padding, distinct values and length per staged column.
WITH cells AS (
    SELECT 'stg_customers' AS table_name, *
    FROM stg_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_products' AS table_name, *
    FROM stg_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_orders' AS table_name, *
    FROM stg_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_orderlines' AS table_name, *
    FROM stg_orderlines UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
    count(*) FILTER (trim(text, ' ') = '') AS n_blank,
    count(*) FILTER (trim(text, ' ') <> '' AND (starts_with(text, ' ') OR ends_with(text, ' '))) AS n_padded,
    count(DISTINCT nullif(trim(text, ' '), '')) AS n_distinct, max(length(text))::INTEGER AS max_length
FROM cells GROUP BY ALL
