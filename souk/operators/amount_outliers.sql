-- Reference SQL (DuckDB): orders above mean + 3 sample standard deviations.
WITH t AS (SELECT avg(total_amount) + 3 * stddev_samp(total_amount) AS threshold FROM parsed_orders)
SELECT o.*, round(t.threshold, 2) AS threshold
FROM parsed_orders o, t
WHERE o.total_amount > t.threshold
