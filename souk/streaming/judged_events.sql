-- Reference SQL (DuckDB): event orders with the first broken rule, NULL when valid.
SELECT e.*,
    CASE
        WHEN customer_id IS NULL AND vendor_id IS NULL AND status IS NULL AND order_date IS NULL AND total_amount IS NULL THEN 'malformed or empty payload'
        WHEN customer_id IS NULL THEN 'missing customer_id'
        WHEN vendor_id IS NULL THEN 'missing vendor_id'
        WHEN order_date IS NULL THEN 'missing or unreadable timestamp'
        WHEN status IS NULL THEN 'missing status'
        WHEN total_amount IS NULL THEN 'missing or oversized amount'
        WHEN status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'status not allowed'
        WHEN total_amount < 0 THEN 'negative amount'
        WHEN NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.id = e.customer_id) THEN 'unknown customer'
        WHEN NOT EXISTS (SELECT 1 FROM clean_vendors v WHERE v.id = e.vendor_id) THEN 'unknown vendor'
    END AS reason
FROM event_orders e
