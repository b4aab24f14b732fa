-- Inserted lines at the price that held when they were rung up.
WITH sales AS (
    SELECT DISTINCT * FROM orderline_changes WHERE op = 'insert' AND ts IS NOT NULL
), quotes AS (
    SELECT * FROM product_updates WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ts ORDER BY seq DESC) = 1
), priced AS (
    SELECT s.seq, s.order_id, s.product_id, s.quantity, q.seq AS price_seq,
        if(q.seq IS NULL, p.current_price, q.new_price) AS unit_price
    FROM sales s ASOF LEFT JOIN quotes q ON s.product_id = q.product_id AND s.ts >= q.ts
    LEFT JOIN pos_product p ON p.product_id = s.product_id
)
SELECT * EXCLUDE (quantity), (unit_price * quantity)::DECIMAL(18, 2) AS line_total FROM priced
