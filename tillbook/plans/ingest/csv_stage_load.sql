-- Every staged record by position, with empty fields as null.
SELECT 'customers' AS file_name,
    nullif(customer_id, '') AS f1, nullif(first_name, '') AS f2, nullif(last_name, '') AS f3,
    nullif(city, '') AS f4, nullif(state, '') AS f5, nullif(zip, '') AS f6,
    nullif(address1, '') AS f7, nullif(address2, '') AS f8, nullif(email, '') AS f9,
    nullif(birthdate, '') AS f10
FROM stg_customers
UNION ALL BY NAME
SELECT 'products' AS file_name,
    nullif(product_id, '') AS f1, nullif(product_name, '') AS f2, nullif(price, '') AS f3,
    nullif(qty_on_hand, '') AS f4
FROM stg_products
UNION ALL BY NAME
SELECT 'orders' AS file_name,
    nullif(order_id, '') AS f1, nullif(customer_id, '') AS f2, nullif(ordered, '') AS f3,
    nullif(shipped, '') AS f4
FROM stg_orders
UNION ALL BY NAME
SELECT 'orderlines' AS file_name,
    nullif(order_id, '') AS f1, nullif(product_id, '') AS f2
FROM stg_orderlines
