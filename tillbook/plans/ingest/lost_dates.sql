-- Staged dates that are filled in but load as null, counted by how they are written.
WITH cells(table_name, column_name, text, accepted) AS (
    SELECT 'customer', 'birthdate', birthdate,
        regexp_extract(birthdate, '^ *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *$', 1)
    FROM stg_customers
    UNION ALL
    SELECT 'orders', field, text,
        regexp_extract(text, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', 1)
    FROM stg_orders UNPIVOT (text FOR field IN (ordered, shipped))
)
SELECT table_name, column_name,
    if(regexp_matches(text, '[1-9]'), regexp_replace(text, '[0-9]', '9', 'g'), text) AS layout,
    count(*) AS n_rows, min(text) AS example
FROM cells
WHERE trim(text, ' ') <> ''
    AND (contains(accepted, '0000') OR try_strptime(accepted, ['%Y-%m-%d', '%m/%d/%Y']) IS NULL)
GROUP BY ALL
