-- Reference SQL (DuckDB): order revenue next to the completed payments of the orders.
WITH paid AS (
    SELECT order_id, sum(CAST(round_even(amount * 100, 0) AS DECIMAL(22,0))) AS paid FROM clean_payments WHERE status = 'completed' GROUP BY 1
), o AS (
    SELECT vendor_id, year(order_date) AS y, month(order_date) AS m, id, count(*) AS n, sum(CAST(round_even(total_amount * 100, 0) AS DECIMAL(22,0))) AS cents
    FROM clean_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT vendor_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, sum(n) AS total_orders, sum(cents) / 100 AS total_revenue, coalesce(sum(paid), 0) / 100 AS paid_amount,
    count(*) FILTER (paid IS NULL) AS unpaid_orders, count(*) FILTER (paid > cents) AS overpaid_orders
FROM o LEFT JOIN paid ON o.id = paid.order_id GROUP BY vendor_id, y, m
