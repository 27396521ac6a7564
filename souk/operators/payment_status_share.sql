-- Reference SQL (DuckDB): payments per status and their percentage share.
WITH g AS (SELECT status, count(*) AS count FROM clean_payments GROUP BY status),
t AS (SELECT sum(count) AS total FROM g)
SELECT status, count,
    CAST((2 * count * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM g, t
ORDER BY count DESC, status NULLS LAST
