-- Reference SQL (DuckDB): accepted events as new orders, numbered in
-- (partition, offset) order after the largest clean order id (the numbering
-- a single micro-batch gives).
SELECT (SELECT coalesce(max(id), 0) FROM clean_orders) + row_number() OVER (ORDER BY partition, "offset") AS id,
    customer_id, vendor_id, order_date, status, total_amount, order_month, order_year
FROM judged_events WHERE reason IS NULL
