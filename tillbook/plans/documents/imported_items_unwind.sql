-- Each item of each order in the branch customer documents.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc END AS body
    FROM export_lines
), entries AS (
    SELECT line_id, body ->> 'customer_name' AS customer_name, unnest(json_extract(body, '$.Orders[*]')) AS entry,
        generate_subscripts(json_extract(body, '$.Orders[*]'), 1) AS order_pos
    FROM parsed WHERE collection = 'Customers'
), items AS (
    SELECT *, unnest(json_extract(entry, '$.Items[*]')) AS item,
        generate_subscripts(json_extract(entry, '$.Items[*]'), 1) AS item_pos
    FROM entries
)
SELECT line_id, order_pos::INTEGER AS order_pos, item_pos::INTEGER AS item_pos, customer_name,
    (entry ->> 'Order Date')::DATE AS order_date, (entry ->> 'Order Total')::DECIMAL(18, 2) AS order_total,
    (item ->> 'Product ID')::BIGINT AS product_id, item ->> 'Product Name' AS product_name,
    (item ->> 'Quantity')::INTEGER AS quantity
FROM items
