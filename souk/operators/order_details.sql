-- Reference SQL (DuckDB): orders with customer and vendor names.
SELECT o.id AS order_id, c.name AS customer, v.name AS vendor, o.order_date, o.status, o.total_amount
FROM clean_orders o
JOIN clean_customers c ON c.id = o.customer_id
JOIN clean_vendors v ON v.id = o.vendor_id
