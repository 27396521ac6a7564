-- Reference SQL (DuckDB): monthly cohorts of customers by their first order.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM clean_orders
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM clean_customers)
), cohorts AS (
    SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS size FROM cohorts GROUP BY 1
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, any_value(size) AS cohort_size, count(*) AS active_customers,
    CAST(((20000 * count(*) + any_value(size)) // (2 * any_value(size))) / 100 AS DECIMAL(5,2)) AS retention_percentage
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month
