-- Reference SQL (DuckDB): valid event orders, one for each distinct message.
SELECT DISTINCT value, customer_id, vendor_id, order_date, total_amount
FROM order_events JOIN judged_events USING (partition, "offset") WHERE reason IS NULL
