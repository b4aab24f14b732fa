-- Products classed by their cumulative share of revenue.
WITH earners AS (
    SELECT product_id, coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS revenue
    FROM pos_orderline JOIN pos_product USING (product_id) GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER () AS total,
        (sum(revenue) OVER best_first)::DECIMAL(18, 2) AS cumulative_revenue
    FROM earners WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, cumulative_revenue,
    CASE WHEN (cumulative_revenue - revenue) * 5 < total * 4 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
