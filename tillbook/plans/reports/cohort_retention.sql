-- Active customers by the month of their first order and the months since.
WITH placed AS (
    SELECT *, min(date_placed) OVER (PARTITION BY customer_id) AS first_order
    FROM pos_order WHERE customer_id IS NOT NULL AND date_placed IS NOT NULL
), active AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_month,
        date_diff('month', first_order, date_placed)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, count(*) AS n_orders
    FROM placed GROUP BY ALL
), cohorts AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM placed GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention FROM active JOIN cohorts USING (cohort_month)
