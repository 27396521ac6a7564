-- Reference SQL (DuckDB): event records numbered after the largest clean order id.
SELECT partition, "offset",
    (SELECT coalesce(max(id), 0) FROM clean_orders) + row_number() OVER (ORDER BY partition, "offset") AS order_id
FROM order_events
