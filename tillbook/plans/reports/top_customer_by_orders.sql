-- The ten customers with the most orders.
WITH counted AS (
    SELECT customer_id, first_name || ' ' || last_name AS customer_name, count(order_id) AS n_orders
    FROM pos_customer LEFT JOIN pos_order USING (customer_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_orders DESC, customer_id)::INTEGER AS place, *
FROM counted QUALIFY place <= 10
