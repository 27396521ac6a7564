-- Reference SQL (DuckDB): raw payments with a NULL or unknown order.
SELECT * FROM raw_payments p
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
