-- Sales and revenue rank per order month and product.
WITH sales AS (
    SELECT strftime(date_placed, '%Y-%m') AS month, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS revenue, count(*) AS n_orders,
        count(DISTINCT customer_id) AS n_buyers
    FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
    WHERE date_placed IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS revenue_rank FROM sales
