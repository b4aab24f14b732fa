-- The recipient of each order shipped to TX.
SELECT date_shipped AS shipping_date, state, count(*) OVER (PARTITION BY date_shipped) AS n_orders,
    first_name || ' ' || last_name AS customer_name
FROM pos_order JOIN pos_customer USING (customer_id) JOIN pos_city USING (zip)
WHERE date_shipped IS NOT NULL AND state = 'TX'
