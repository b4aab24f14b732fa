-- An unbroken monthly series of units per product.
WITH sold AS (
    SELECT product_id, date_trunc('month', date_placed) AS first_day, quantity
    FROM pos_orderline JOIN pos_order USING (order_id) WHERE date_placed IS NOT NULL
), calendar AS (
    SELECT product_id,
        unnest(generate_series(min(first_day), (SELECT max(first_day) FROM sold), INTERVAL 1 MONTH))
            AS first_day
    FROM sold GROUP BY product_id
), series AS (
    SELECT product_id, first_day, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM calendar LEFT JOIN sold USING (product_id, first_day) GROUP BY ALL
)
SELECT product_id, strftime(first_day, '%Y-%m') AS month, units, lag(units) OVER by_month AS previous_units,
    lag(units, 12) OVER by_month AS year_ago_units,
    units + lag(units, 1, 0) OVER by_month + lag(units, 2, 0) OVER by_month AS units_3_months
FROM series WINDOW by_month AS (PARTITION BY product_id ORDER BY first_day)
