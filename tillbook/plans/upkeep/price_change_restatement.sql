-- Monthly revenue before and after the price updates.
WITH new_products AS (
    SELECT product_id, new_name AS product_name, new_price AS current_price,
        new_quantity AS available_quantity
    FROM product_updates QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
    UNION ALL SELECT * FROM pos_product ANTI JOIN product_updates USING (product_id)
)
SELECT strftime(date_placed, '%Y-%m') AS month,
    coalesce(sum(quantity * a.current_price), 0)::DECIMAL(18, 2) AS revenue_before,
    coalesce(sum(quantity * b.current_price), 0)::DECIMAL(18, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(18, 2) AS difference,
    count(*) FILTER (a.current_price IS DISTINCT FROM b.current_price) AS repriced_lines
FROM pos_orderline JOIN pos_order USING (order_id)
JOIN pos_product a USING (product_id) JOIN new_products b USING (product_id)
WHERE date_placed IS NOT NULL
GROUP BY month
