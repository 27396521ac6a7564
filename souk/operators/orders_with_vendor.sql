-- Reference SQL (DuckDB): orders paired with their vendor rows.
SELECT o.id AS order_id, o.vendor_id, v.name AS vendor_name, o.order_date, o.status, o.total_amount
FROM clean_orders o JOIN clean_vendors v ON v.id = o.vendor_id
