-- Rows checked and rows at fault for each primary key and reference of the live tables.
WITH verdicts(table_name, rule, broken) AS (
    SELECT 'city', 'primary key', count(zip) OVER (PARTITION BY zip) <> 1 FROM pos_city
    UNION ALL
    SELECT 'customer', 'primary key', count(customer_id) OVER (PARTITION BY customer_id) <> 1 FROM pos_customer
    UNION ALL
    SELECT 'product', 'primary key', count(product_id) OVER (PARTITION BY product_id) <> 1 FROM pos_product
    UNION ALL
    SELECT 'orders', 'primary key', count(order_id) OVER (PARTITION BY order_id) <> 1 FROM pos_order
    UNION ALL
    SELECT 'orderline', 'primary key',
        count(*) OVER (PARTITION BY order_id, product_id) > 1 OR order_id IS NULL OR product_id IS NULL
    FROM pos_orderline
    UNION ALL
    SELECT 'customer', 'refers to city', NOT EXISTS (FROM pos_city p WHERE p.zip = c.zip)
    FROM pos_customer c WHERE zip IS NOT NULL
    UNION ALL
    SELECT 'orders', 'refers to customer', NOT EXISTS (FROM pos_customer p WHERE p.customer_id = c.customer_id)
    FROM pos_order c WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'orderline', 'refers to product', NOT EXISTS (FROM pos_product p WHERE p.product_id = c.product_id)
    FROM pos_orderline c WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'orderline', 'refers to orders', NOT EXISTS (FROM pos_order p WHERE p.order_id = c.order_id)
    FROM pos_orderline c WHERE order_id IS NOT NULL
)
SELECT table_name, rule, count(*) AS checked_rows, count(*) FILTER (broken) AS broken_rows
FROM verdicts GROUP BY ALL
