-- Broken lines and the money in the customer and demand files of each export.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc END AS body
    FROM export_lines
), entries AS (
    SELECT export_id, unnest(json_extract(body, '$.Orders[*]')) AS entry
    FROM parsed WHERE collection = 'Customers'
), totals AS (
    SELECT export_id, count(*) FILTER (trim(doc, ' ') <> '' AND body IS NULL) AS broken_lines,
        (SELECT coalesce(sum((entry ->> 'Order Total')::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) FROM entries
            WHERE entries.export_id = parsed.export_id AND (entry ->> 'Order Date') IS NOT NULL
        ) AS customers_total,
        coalesce(sum(
            list_sum((body ->> '$.products[*].customers[*].orders[*]."Line Total"')::DECIMAL(18, 2)[])
        ) FILTER (collection = 'Custom2'), 0)::DECIMAL(18, 2) AS demand_total
    FROM parsed GROUP BY export_id
)
SELECT *, customers_total = demand_total AND broken_lines = 0 AS consistent FROM totals
