-- Recency, frequency and spending scores from 1 to 5.
WITH totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
), activity AS (
    SELECT customer_id, max(date_placed) AS last_order, count(*) AS n_orders,
        sum(order_total)::DECIMAL(18, 2) AS total_spent
    FROM totals WHERE customer_id IS NOT NULL AND date_placed IS NOT NULL GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM activity
