-- Changes of both feeds per two-minute window.
WITH changes AS (
    SELECT seq, ts, product_id, op FROM orderline_changes
    UNION SELECT seq, ts, product_id, NULL FROM product_updates
)
SELECT time_bucket(INTERVAL 2 MINUTE, ts) AS window_start, count(*) FILTER (op = 'insert') AS n_inserts,
    count(*) FILTER (op = 'delete') AS n_deletes, count(*) FILTER (op IS NULL) AS n_updates,
    count(DISTINCT product_id) AS n_products
FROM changes WHERE ts IS NOT NULL GROUP BY ALL
