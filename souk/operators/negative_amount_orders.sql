-- Reference SQL (DuckDB): raw orders whose parsed amount is negative.
SELECT * FROM parsed_orders WHERE total_amount < 0
