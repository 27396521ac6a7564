-- Reference SQL (DuckDB): the twenty newest orders of the window with names.
SELECT o.id AS order_id, c.name AS customer, v.name AS vendor, o.order_date, o.status, o.total_amount
FROM clean_orders o
JOIN clean_customers c ON c.id = o.customer_id
JOIN clean_vendors v ON v.id = o.vendor_id
WHERE o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
ORDER BY o.order_date DESC, o.id
LIMIT 20
