-- Every order month with each product sold and each order line of a known buyer.
WITH order_months AS (
    SELECT DISTINCT strftime(date_placed, '%Y-%m') AS month FROM pos_order WHERE date_placed IS NOT NULL
), entries AS (
    SELECT strftime(date_placed, '%Y-%m') AS month, product_id, product_name,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS total_revenue,
        coalesce(sum(quantity), 0)::BIGINT AS total_units_ordered
    FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
    WHERE date_placed IS NOT NULL
    GROUP BY ALL
), bought AS (
    SELECT strftime(date_placed, '%Y-%m') AS month, product_id, customer_id,
        first_name || ' ' || last_name AS customer_name, order_id, date_placed AS order_date, quantity,
        (current_price * quantity)::DECIMAL(18, 2) AS line_total
    FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
    JOIN pos_customer USING (customer_id)
)
SELECT month, product_id, product_name, total_units_ordered, total_revenue, customer_id, customer_name,
    order_id, order_date, quantity, line_total
FROM order_months LEFT JOIN entries USING (month) LEFT JOIN bought USING (month, product_id)
