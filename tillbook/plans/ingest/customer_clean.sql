-- Staged customers as typed rows.
SELECT TRY_CAST(regexp_extract(customer_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS customer_id,
    nullif(trim(first_name, ' '), '') AS first_name, nullif(trim(last_name, ' '), '') AS last_name,
    nullif(trim(email, ' '), '') AS email, nullif(trim(address1, ' '), '') AS address1,
    nullif(trim(address2, ' '), '') AS address2, NULL::VARCHAR AS phone,
    CASE WHEN NOT contains(birthdate, '0000')
            AND regexp_full_match(birthdate, ' *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *')
        THEN try_strptime(trim(birthdate, ' '), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS birthdate,
    TRY_CAST(regexp_extract(lpad(nullif(trim(zip, ' '), ''), 5, '0'), '^[0-9]{5}$') AS BIGINT) AS zip
FROM stg_customers
