-- Staged orders as typed rows.
SELECT TRY_CAST(regexp_extract(order_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS order_id,
    CASE WHEN NOT contains(ordered, '0000') AND regexp_full_match(ordered,
            '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_strptime(split_part(ordered, ' ', 1), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS date_placed,
    CASE WHEN NOT contains(shipped, '0000') AND regexp_full_match(shipped,
            '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_strptime(split_part(shipped, ' ', 1), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS date_shipped,
    TRY_CAST(regexp_extract(customer_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS customer_id
FROM stg_orders
