-- Reference SQL (DuckDB): products that at least three orders hold together.
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM clean_order_items WHERE order_id IS NOT NULL AND product_id IN (SELECT id FROM clean_products)
), n AS (
    SELECT product_id, count(*) AS n FROM b GROUP BY 1
), pairs AS (
    SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT pairs.product_id, companion_id, shared_orders, shared_orders / a.n AS confidence,
    shared_orders * (SELECT count(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM pairs JOIN n a ON pairs.product_id = a.product_id JOIN n c ON companion_id = c.product_id
