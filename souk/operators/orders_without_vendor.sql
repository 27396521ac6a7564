-- Reference SQL (DuckDB): raw orders with a NULL or unknown vendor.
SELECT * FROM parsed_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_vendors v WHERE v.id = o.vendor_id)
