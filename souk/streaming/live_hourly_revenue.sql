-- Reference SQL (DuckDB): orders and revenue per hour of event time.
SELECT CAST(date_trunc('hour', order_date) AS TIMESTAMP) AS hour_start, count(*) AS orders, sum(total_amount) AS revenue FROM message_orders GROUP BY 1
