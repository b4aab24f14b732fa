-- Orders, buyers and revenue by state and month, with subtotals.
WITH totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
), placed AS (
    SELECT *, strftime(date_placed, '%Y-%m') AS month
    FROM totals LEFT JOIN pos_customer USING (customer_id) LEFT JOIN pos_city USING (zip)
    WHERE date_placed IS NOT NULL
)
SELECT ['state_month', 'state', 'month', 'all'][grouping(state, month) + 1] AS level, state, month,
    count(*) AS n_orders, count(DISTINCT customer_id) AS n_buyers, sum(order_total)::DECIMAL(18, 2) AS revenue
FROM placed GROUP BY CUBE (state, month) HAVING count(*) > 0
