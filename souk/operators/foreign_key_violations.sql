-- Reference SQL (DuckDB): rows whose non-NULL foreign key has no parent.
SELECT 'products' AS table_name, c.id, 'vendor_id' AS column_name, CAST(c.vendor_id AS BIGINT) AS key_value FROM clean_products c
WHERE c.vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_vendors p WHERE p.id = c.vendor_id)
UNION ALL
SELECT 'orders' AS table_name, c.id, 'customer_id' AS column_name, CAST(c.customer_id AS BIGINT) AS key_value FROM clean_orders c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'orders' AS table_name, c.id, 'vendor_id' AS column_name, CAST(c.vendor_id AS BIGINT) AS key_value FROM clean_orders c
WHERE c.vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_vendors p WHERE p.id = c.vendor_id)
UNION ALL
SELECT 'order_items' AS table_name, c.id, 'order_id' AS column_name, CAST(c.order_id AS BIGINT) AS key_value FROM raw_order_items c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_orders p WHERE p.id = c.order_id)
UNION ALL
SELECT 'order_items' AS table_name, c.id, 'product_id' AS column_name, CAST(c.product_id AS BIGINT) AS key_value FROM raw_order_items c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'payments' AS table_name, c.id, 'order_id' AS column_name, CAST(c.order_id AS BIGINT) AS key_value FROM clean_payments c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_orders p WHERE p.id = c.order_id)
