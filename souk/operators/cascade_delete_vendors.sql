-- Reference SQL (DuckDB): rows removed and left per table when vendor 7 goes.
WITH gone_orders AS (SELECT DISTINCT id FROM clean_orders WHERE vendor_id = 7),
gone_products AS (SELECT DISTINCT id FROM clean_products WHERE vendor_id = 7),
counts AS (
    SELECT 'vendors' AS table_name, count(*) AS total, count(*) FILTER (WHERE id = 7) AS removed FROM clean_vendors
    UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE vendor_id = 7) FROM clean_products
    UNION ALL SELECT 'customers', count(*), 0 FROM clean_customers
    UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE vendor_id = 7) FROM clean_orders
    UNION ALL SELECT 'order_items', count(*), count(*) FILTER (
        WHERE order_id IN (SELECT id FROM gone_orders) OR product_id IN (SELECT id FROM gone_products))
        FROM raw_order_items
    UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE order_id IN (SELECT id FROM gone_orders)) FROM clean_payments
)
SELECT table_name, removed AS rows_removed, total - removed AS rows_left FROM counts
