-- Frequent sets, grown one product at a time with the orders that hold them.
WITH RECURSIVE total AS (
    SELECT count(DISTINCT order_id) AS n FROM pos_orderline
), grown AS (
    SELECT [product_id] AS ids, list(order_id) AS holders FROM pos_orderline
    GROUP BY product_id HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT n FROM total)
    UNION ALL
    SELECT list_append(ids, product_id), list(order_id)
    FROM (SELECT ids, unnest(holders) AS order_id FROM grown) JOIN pos_orderline USING (order_id)
    WHERE product_id > ids[-1]
    GROUP BY ids, product_id HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT n FROM total)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, len(holders) AS n_orders,
    len(holders) / (SELECT n FROM total) AS support
FROM grown
