-- Reference SQL (DuckDB): headline counts, orders in the first half of 2024.
SELECT (SELECT count(*) FROM clean_vendors) AS total_vendors,
    (SELECT count(*) FROM clean_products) AS total_products,
    (SELECT count(*) FROM clean_customers) AS total_customers,
    (SELECT count(*) FROM clean_orders
     WHERE order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00') AS total_orders
