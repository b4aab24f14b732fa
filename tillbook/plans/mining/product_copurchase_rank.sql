-- Weighted PageRank after 20 steps, on the full list of product pairs.
WITH RECURSIVE pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM pos_orderline a JOIN pos_orderline b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), nodes AS (
    SELECT product_id, count(*) AS n_partners, sum(together) AS weight, count(*) OVER () AS n
    FROM pairs GROUP BY product_id
), scores AS (
    SELECT 0 AS step, product_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, other_id, 0.15 / n + 0.85 * sum(score * together / weight)
    FROM scores JOIN nodes USING (product_id) JOIN pairs USING (product_id)
    WHERE step < 20 GROUP BY step, other_id, n
)
SELECT product_id, n_partners, score FROM nodes JOIN scores USING (product_id) WHERE step = 20
