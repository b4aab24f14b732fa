-- The name of each customer who bought the recalled product.
SELECT first_name || ' ' || last_name AS customer_name FROM pos_customer
WHERE customer_id IN (
    SELECT customer_id FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
    WHERE product_name = 'Moss grey Quorvane Standing Desk'
)
