-- Reference SQL (DuckDB): orders of a customer at most 30 minutes apart are one session.
WITH marked AS (
    SELECT *, coalesce(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > INTERVAL 30 MINUTE, true) AS opens FROM message_orders
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY order_date RANGE UNBOUNDED PRECEDING) AS nr FROM marked
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS orders, count(DISTINCT vendor_id) AS vendors, sum(total_amount) AS revenue
FROM numbered GROUP BY customer_id, nr
