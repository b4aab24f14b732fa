-- All order totals of the customers with an order above 9000.
WITH totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
)
SELECT customer_id, first_name || ' ' || last_name AS customer_name, order_total
FROM totals JOIN pos_customer USING (customer_id)
QUALIFY max(order_total) OVER (PARTITION BY customer_id) > 9000
