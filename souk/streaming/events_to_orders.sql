-- Reference SQL (DuckDB): events as order rows.
SELECT * FROM event_orders
