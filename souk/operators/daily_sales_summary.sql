-- Reference SQL (DuckDB): per day and vendor, orders, revenue, average and
-- the category with the largest item subtotal.
WITH o AS (
    SELECT id, CAST(order_date AS DATE) AS summary_date, vendor_id, total_amount
    FROM clean_orders WHERE order_date IS NOT NULL
), g AS (
    SELECT summary_date, vendor_id, count(*) AS n,
        sum(CAST(total_amount AS DECIMAL(12,2))) AS revenue,
        CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS HUGEINT) AS cents
    FROM o GROUP BY summary_date, vendor_id
), c AS (
    SELECT o.summary_date, o.vendor_id, p.category, coalesce(sum(i.subtotal), 0) AS subtotal
    FROM o JOIN raw_order_items i ON i.order_id = o.id
    JOIN clean_products p ON p.id = i.product_id
    GROUP BY o.summary_date, o.vendor_id, p.category
), top AS (
    SELECT summary_date, vendor_id, arg_min(category, (-subtotal, category)) AS top_category
    FROM c GROUP BY summary_date, vendor_id
)
SELECT g.summary_date, g.vendor_id, CAST(g.n AS INTEGER) AS total_orders,
    CAST(g.revenue AS DECIMAL(14,2)) AS total_revenue,
    CAST(CAST((2 * g.cents + g.n) // (2 * g.n) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS avg_order_value,
    top.top_category
FROM g LEFT JOIN top ON top.summary_date = g.summary_date AND top.vendor_id IS NOT DISTINCT FROM g.vendor_id
