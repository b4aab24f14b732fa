-- Every product with each of its buyers.
WITH buyers AS (
    SELECT DISTINCT product_id, customer_id, first_name || ' ' || last_name AS customer_name
    FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_customer USING (customer_id)
)
SELECT product_id, current_price, product_name,
    count(customer_id) OVER (PARTITION BY product_id) AS n_customers, customer_id, customer_name
FROM pos_product LEFT JOIN buyers USING (product_id)
