-- Every manifest with each item of each order on it.
WITH addressed AS (
    SELECT customer_id, zip, state, first_name || ' ' || last_name AS customer_name,
        CASE WHEN trim(address2, ' ') <> '' THEN address1 || ' #' || address2 ELSE address1 END
            AS printed_address_1,
        city || ', ' || state || '   ' || printf('%05d', zip) AS printed_address_2
    FROM pos_customer LEFT JOIN pos_city USING (zip)
), totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
), shipped AS (
    SELECT * FROM totals JOIN addressed USING (customer_id) SEMI JOIN pos_city USING (zip)
    WHERE date_shipped IS NOT NULL
), manifests AS (
    SELECT date_shipped, state, count(state) AS n_orders FROM shipped GROUP BY date_shipped, state
)
SELECT date_shipped AS shipping_date, state, n_orders, order_id, customer_name, printed_address_1,
    printed_address_2, order_total, product_id, product_name, quantity
FROM manifests LEFT JOIN shipped USING (date_shipped, state)
LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
