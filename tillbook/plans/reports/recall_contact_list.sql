-- Buyers of the recalled product with their shipped and unshipped units.
SELECT product_id, customer_id, first_name || ' ' || last_name AS customer_name, email, count(*) AS n_orders,
    coalesce(sum(quantity) FILTER (date_shipped IS NOT NULL), 0)::BIGINT AS shipped_units,
    coalesce(sum(quantity) FILTER (date_shipped IS NULL), 0)::BIGINT AS unshipped_units,
    max(date_shipped) AS last_shipped
FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
JOIN pos_customer USING (customer_id)
WHERE product_name = 'Moss grey Quorvane Standing Desk'
GROUP BY ALL
