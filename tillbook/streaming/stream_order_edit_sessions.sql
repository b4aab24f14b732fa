-- Changes per order, split at pauses of more than ten minutes.
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY order_id ORDER BY ts) > INTERVAL 10 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM orderline_changes WHERE ts IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY ts) AS pauses FROM paused
)
SELECT order_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_changes,
    count(*) FILTER (op = 'delete') AS n_deletes, count(DISTINCT product_id) AS n_products
FROM numbered GROUP BY order_id, pauses
