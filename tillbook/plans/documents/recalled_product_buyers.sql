-- The buyers of each product with the recalled name.
SELECT DISTINCT product_id, customer_id, first_name || ' ' || last_name AS customer_name
FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
JOIN pos_customer USING (customer_id)
WHERE product_name = 'Moss grey Quorvane Standing Desk'
