-- The customer who has spent the most.
WITH totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
)
SELECT customer_id, first_name || ' ' || last_name AS customer_name,
    coalesce(sum(order_total), 0)::DECIMAL(18, 2) AS total_spent
FROM pos_customer LEFT JOIN totals USING (customer_id)
GROUP BY ALL ORDER BY total_spent DESC, customer_id LIMIT 1
