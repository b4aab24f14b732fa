-- Each insert of the recalled product, with whom to tell.
SELECT DISTINCT seq, ts, order_id, product_id, quantity, customer_id, email
FROM orderline_changes JOIN pos_product USING (product_id)
LEFT JOIN pos_order USING (order_id) LEFT JOIN pos_customer USING (customer_id)
WHERE op = 'insert' AND product_name = 'Moss grey Quorvane Standing Desk'
