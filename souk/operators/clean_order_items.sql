-- Reference SQL (DuckDB) for the order item cleaner.
WITH d AS (
    SELECT DISTINCT id, order_id, product_id, coalesce(quantity, 1) AS q, quantity, unit_price, subtotal FROM raw_order_items
), priced AS (
    SELECT id, order_id, product_id, q, coalesce(unit_price,
        CAST(sign(subtotal) * ((2 * CAST(abs(subtotal) * 100 AS BIGINT) + q) // (2 * q)) / 100 AS DECIMAL(12,2))) AS price
    FROM d WHERE q >= 1
)
SELECT id, order_id, product_id, q AS quantity, CAST(price AS DECIMAL(12,2)) AS unit_price, CAST(q * CAST(price AS DECIMAL(20,2)) AS DECIMAL(22,2)) AS subtotal
FROM priced WHERE price >= 0
