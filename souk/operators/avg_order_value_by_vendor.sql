-- Reference SQL (DuckDB): average order value per vendor, half up to six places.
WITH g AS (
    SELECT vendor_id, CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS HUGEINT) AS cents, count(*) AS n
    FROM clean_orders
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
)
SELECT vendor_id,
    CAST(CAST((2 * cents * 10000 + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) AS avg_order_value
FROM g
ORDER BY avg_order_value DESC, vendor_id
