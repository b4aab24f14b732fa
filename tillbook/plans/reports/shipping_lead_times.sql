-- Days to ship per state and order month.
WITH grouped AS (
    SELECT state, strftime(date_placed, '%Y-%m') AS month, count(*) AS n_orders,
        count(*) - count(date_shipped) AS unshipped,
        count(*) FILTER (date_shipped < date_placed) AS shipped_early,
        list_sort(list(date_shipped - date_placed) FILTER (date_shipped >= date_placed)) AS waits
    FROM pos_order LEFT JOIN pos_customer USING (customer_id) LEFT JOIN pos_city USING (zip)
    WHERE date_placed IS NOT NULL
    GROUP BY state, month
)
SELECT state, month, n_orders, unshipped, shipped_early, list_avg(waits) AS mean_days,
    waits[(len(waits) + 1) // 2]::INTEGER AS median_days, waits[(9 * len(waits) + 9) // 10]::INTEGER AS p90_days
FROM grouped
