-- Postal labels of the customers whose state is known.
WITH addressed AS (
    SELECT customer_id, zip, state, first_name || ' ' || last_name AS customer_name,
        CASE WHEN trim(address2, ' ') <> '' THEN address1 || ' #' || address2 ELSE address1 END
            AS printed_address_1,
        city || ', ' || state || '   ' || printf('%05d', zip) AS printed_address_2
    FROM pos_customer LEFT JOIN pos_city USING (zip)
)
SELECT customer_id, state, customer_name, printed_address_1, printed_address_2,
    customer_name || printed_address_1 || printed_address_2 IS NOT NULL AS mailable
FROM addressed WHERE state IS NOT NULL
