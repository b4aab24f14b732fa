-- The first ten customers whose city line contains TX.
WITH addressed AS (
    SELECT customer_id, zip, state, first_name || ' ' || last_name AS customer_name,
        CASE WHEN trim(address2, ' ') <> '' THEN address1 || ' #' || address2 ELSE address1 END
            AS printed_address_1,
        city || ', ' || state || '   ' || printf('%05d', zip) AS printed_address_2
    FROM pos_customer LEFT JOIN pos_city USING (zip)
)
SELECT customer_id, customer_name, printed_address_2 FROM addressed
WHERE contains(printed_address_2, 'TX') ORDER BY customer_id LIMIT 10
