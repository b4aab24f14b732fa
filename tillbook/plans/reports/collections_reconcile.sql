-- Monthly revenue split by which collections show it.
WITH totals AS (
    SELECT order_id, customer_id, date_placed, date_shipped, count(product_id) AS n_items,
        coalesce(sum(current_price * quantity), 0)::DECIMAL(18, 2) AS order_total
    FROM pos_order LEFT JOIN pos_orderline USING (order_id) LEFT JOIN pos_product USING (product_id)
    GROUP BY ALL
), placed AS (
    SELECT *, pos_customer.customer_id IS NOT NULL AS known, date_shipped IS NOT NULL AS sent
    FROM totals LEFT JOIN pos_customer USING (customer_id) LEFT JOIN pos_city USING (zip)
)
SELECT strftime(date_placed, '%Y-%m') AS month, sum(order_total)::DECIMAL(18, 2) AS all_orders,
    coalesce(sum(order_total) FILTER (NOT known), 0)::DECIMAL(18, 2) AS no_customer,
    coalesce(sum(order_total) FILTER (known AND NOT sent), 0)::DECIMAL(18, 2) AS unshipped,
    coalesce(sum(order_total) FILTER (known AND sent AND state IS NULL), 0)::DECIMAL(18, 2) AS no_state,
    (all_orders - no_customer - unshipped - no_state)::DECIMAL(18, 2) AS in_manifests,
    (all_orders - no_customer)::DECIMAL(18, 2) AS in_customers,
    coalesce(sum(order_total) FILTER (date_placed IS NOT NULL), 0)::DECIMAL(18, 2) AS in_demand
FROM placed GROUP BY month
