-- Reference SQL (DuckDB): payments per status.
SELECT status, count(*) AS count
FROM clean_payments
GROUP BY status
ORDER BY count DESC, status NULLS LAST
