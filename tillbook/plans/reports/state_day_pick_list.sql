-- Units of each product shipped to TX per day.
SELECT date_shipped AS shipping_date, product_id, product_name, count(*) AS n_orders,
    count(DISTINCT zip) AS n_zips, coalesce(sum(quantity), 0)::BIGINT AS units
FROM pos_orderline JOIN pos_order USING (order_id) JOIN pos_product USING (product_id)
JOIN pos_customer USING (customer_id) JOIN pos_city USING (zip)
WHERE date_shipped IS NOT NULL AND state = 'TX'
GROUP BY ALL
