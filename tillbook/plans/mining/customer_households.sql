-- Customers grouped by everything that a shared email or address lets them reach.
WITH RECURSIVE folded AS (
    SELECT customer_id, zip, nullif(lower(trim(email, ' ')), '') AS mail,
        nullif(lower(trim(address1, ' ')), '') AS street, coalesce(lower(trim(address2, ' ')), '') AS unit,
        count(*) OVER (PARTITION BY lower(trim(email, ' '))) AS holders
    FROM pos_customer
), links AS (
    SELECT a.customer_id AS member, b.customer_id AS other
    FROM folded a JOIN folded b USING (mail) WHERE a.holders <= 20
    UNION ALL SELECT a.customer_id, b.customer_id FROM folded a JOIN folded b USING (zip, street, unit)
), reach AS (
    SELECT customer_id, customer_id AS member FROM pos_customer
    UNION SELECT customer_id, other FROM reach JOIN links USING (member)
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size FROM reach GROUP BY customer_id
