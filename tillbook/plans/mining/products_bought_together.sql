-- The five most frequent partners of each product, by brute force.
WITH pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM pos_orderline a JOIN pos_orderline b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), held AS (
    SELECT product_id, count(*) AS n FROM pos_orderline GROUP BY ALL
)
SELECT p.product_id,
    row_number() OVER (PARTITION BY p.product_id ORDER BY together DESC, other_id)::INTEGER AS place,
    other_id, together, together / a.n AS confidence,
    together / a.n * (SELECT count(DISTINCT order_id) FROM pos_orderline) / b.n AS lift
FROM pairs p JOIN held a ON a.product_id = p.product_id JOIN held b ON b.product_id = other_id
WHERE together >= 3 QUALIFY place <= 5
