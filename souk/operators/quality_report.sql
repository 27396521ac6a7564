-- Reference SQL (DuckDB): the five graded checks.
WITH counts AS (
    SELECT 'negative_amounts' AS check_name, (SELECT count(*) FROM parsed_orders WHERE total_amount < 0) AS offending_rows, CAST(NULL AS DOUBLE) AS threshold
    UNION ALL SELECT 'orphan_vendor_orders', (SELECT count(*) FROM parsed_orders o WHERE NOT EXISTS (SELECT 1 FROM raw_vendors v WHERE v.id = o.vendor_id)), NULL
    UNION ALL SELECT 'duplicate_order_ids', (SELECT count(*) FROM raw_orders WHERE id IN (SELECT id FROM raw_orders GROUP BY id HAVING count(*) > 1)), NULL
    UNION ALL SELECT 'orphan_payments', (SELECT count(*) FROM raw_payments p WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)), NULL
    UNION ALL SELECT 'outliers',
        (SELECT count(*) FROM parsed_orders WHERE total_amount > (SELECT avg(total_amount) + 3 * stddev_samp(total_amount) FROM parsed_orders)),
        (SELECT round(avg(total_amount) + 3 * stddev_samp(total_amount), 2) FROM parsed_orders)
), graded AS (
    SELECT *, CASE WHEN offending_rows = 0 THEN 'PASS' WHEN check_name = 'outliers' THEN 'WARN' ELSE 'FAIL' END AS status
    FROM counts
)
SELECT check_name, status, offending_rows, threshold,
    CAST((SELECT count(*) FROM graded WHERE status <> 'FAIL') AS INTEGER) AS checks_passed,
    5 AS checks_total
FROM graded
