-- Reference SQL (DuckDB): events per (vendor, status) over the whole topic.
SELECT vendor_id, status, count(*) AS count FROM parsed_events GROUP BY vendor_id, status ORDER BY vendor_id
