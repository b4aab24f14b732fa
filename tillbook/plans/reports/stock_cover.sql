-- Free stock per product, and the days it lasts at the pace of the last 90 days of sales.
WITH sold AS (
    SELECT * FROM pos_orderline JOIN pos_order USING (order_id) WHERE quantity > 0
), counted AS (
    SELECT product_id, product_name, available_quantity,
        coalesce(sum(quantity) FILTER (date_shipped IS NULL), 0)::BIGINT AS open_units,
        coalesce(sum(quantity) FILTER (date_placed > (SELECT max(date_placed) - 90 FROM sold)), 0)::BIGINT
            AS recent_units
    FROM pos_product LEFT JOIN sold USING (product_id)
    WHERE available_quantity IS NOT NULL
    GROUP BY product_id, product_name, available_quantity
)
SELECT *, greatest(available_quantity - open_units, 0) * 90 // nullif(recent_units, 0) AS days_of_cover
FROM counted
