-- Every customer with each item of each order.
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
), placed AS (
    SELECT *, count(order_id) OVER (PARTITION BY customer_id) AS n_orders
    FROM addressed LEFT JOIN totals USING (customer_id)
)
SELECT customer_id, customer_name, printed_address_1, printed_address_2, n_orders, order_total,
    date_placed AS order_date, date_shipped AS shipping_date, n_items, product_id, quantity, product_name
FROM placed LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
