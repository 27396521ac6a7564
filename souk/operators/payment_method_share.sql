-- Reference SQL (DuckDB): payments per method and their percentage share.
WITH g AS (SELECT method, count(*) AS count FROM clean_payments GROUP BY method),
t AS (SELECT sum(count) AS total FROM g)
SELECT method, count,
    CAST((2 * count * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM g, t
ORDER BY count DESC, method NULLS LAST
