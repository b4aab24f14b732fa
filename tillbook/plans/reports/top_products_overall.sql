-- The five best products by revenue over all dated orders.
WITH totals AS (
    SELECT product_id, product_name,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS total_revenue,
        coalesce(sum(quantity), 0)::BIGINT AS total_units,
        count(DISTINCT strftime(date_placed, '%Y-%m')) AS n_months
    FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
    WHERE date_placed IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id)::INTEGER AS place, *
FROM totals QUALIFY place <= 5
