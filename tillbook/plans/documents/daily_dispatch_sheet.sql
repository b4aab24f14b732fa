-- Each item of each order on the latest manifest for TX.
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
    SELECT * FROM totals JOIN addressed USING (customer_id) WHERE state = 'TX'
    QUALIFY date_shipped = max(date_shipped) OVER ()
), manifest AS (
    SELECT *, count(*) OVER () AS n_orders, (sum(order_total) OVER ())::DECIMAL(18, 2) AS manifest_total
    FROM shipped
)
SELECT date_shipped AS shipping_date, state, n_orders, manifest_total, order_id, customer_name,
    printed_address_1, printed_address_2, order_total, product_id, product_name, quantity
FROM manifest LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
