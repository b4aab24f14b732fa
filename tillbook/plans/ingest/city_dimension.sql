-- The distinct zip, city and state of the staged customers.
SELECT DISTINCT * FROM (
    SELECT TRY_CAST(regexp_extract(lpad(nullif(trim(zip, ' '), ''), 5, '0'), '^[0-9]{5}$') AS BIGINT) AS zip,
        nullif(trim(city, ' '), '') AS city, nullif(trim(state, ' '), '') AS state
    FROM stg_customers
) WHERE zip IS NOT NULL
