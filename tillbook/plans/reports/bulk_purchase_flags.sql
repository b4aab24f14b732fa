-- Lines with fifty or more units of a product that costs 100 or more.
SELECT order_id, product_id, customer_id, first_name || ' ' || last_name AS customer_name, date_placed,
    product_name, quantity, (current_price * quantity)::DECIMAL(18, 2) AS line_total
FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
JOIN pos_customer USING (customer_id)
WHERE quantity >= 50 AND current_price >= 100
