-- Reference SQL (DuckDB): every raw order row whose id occurs more than once.
SELECT * FROM parsed_orders
WHERE id IN (SELECT id FROM raw_orders GROUP BY id HAVING count(*) > 1)
