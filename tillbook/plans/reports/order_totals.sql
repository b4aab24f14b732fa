-- Every order at today's prices.
SELECT order_id, customer_id, count(product_id) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(product_id) - count(current_price * quantity) AS unpriced_lines,
    coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
GROUP BY ALL
