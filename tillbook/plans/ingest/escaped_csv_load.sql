-- Every staged row, unchanged, with its fields by position.
SELECT 'customers' AS file_name, * FROM stg_customers AS raw(f1, f2, f3, f4, f5, f6, f7, f8, f9, f10)
UNION ALL BY NAME SELECT 'products' AS file_name, * FROM stg_products AS raw(f1, f2, f3, f4)
UNION ALL BY NAME SELECT 'orders' AS file_name, * FROM stg_orders AS raw(f1, f2, f3, f4)
UNION ALL BY NAME SELECT 'orderlines' AS file_name, * FROM stg_orderlines AS raw(f1, f2)
