-- Open lines that stock cannot fill when the oldest orders go first.
WITH queued AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY date_placed NULLS LAST, order_id)
        - greatest(available_quantity, 0) AS beyond
    FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
    WHERE quantity > 0 AND date_shipped IS NULL AND available_quantity IS NOT NULL
)
SELECT order_id, product_id, date_placed, quantity, (quantity - least(quantity, beyond))::BIGINT AS allotted,
    least(quantity, beyond)::BIGINT AS short_units
FROM queued WHERE beyond > 0
