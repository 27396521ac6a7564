-- Reference SQL (DuckDB): rows removed and left after deleting customers 5 and 12,
-- orders 15, 20 and 32, and product 3 with their dependents.
WITH o AS (
    SELECT id, (id IN (15, 20, 32) OR (customer_id IN (5, 12) AND customer_id IN (SELECT id FROM clean_customers))) IS TRUE AS gone FROM clean_orders
), i AS (
    SELECT (order_id IN (SELECT id FROM o WHERE gone) OR (product_id = 3 AND product_id IN (SELECT id FROM clean_products))) IS TRUE AS gone FROM raw_order_items
), marked AS (
    SELECT 'customers' AS t, id IN (5, 12) AS gone FROM clean_customers
    UNION ALL SELECT 'products', id = 3 FROM clean_products
    UNION ALL SELECT 'orders', gone FROM o
    UNION ALL SELECT 'order_items', gone FROM i
    UNION ALL SELECT 'payments', (order_id IN (SELECT id FROM o WHERE gone)) IS TRUE FROM clean_payments
)
SELECT t AS table_name, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left FROM marked GROUP BY t
