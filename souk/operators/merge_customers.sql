-- Reference SQL (DuckDB): ids connected by shared e-mails, each with its smallest id.
WITH RECURSIVE same AS (
    SELECT DISTINCT a.id, b.id AS other FROM clean_customers a JOIN clean_customers b ON a.email = b.email AND a.email <> ''
), reach AS (
    SELECT id, id AS other FROM clean_customers
    UNION
    SELECT reach.id, same.other FROM reach JOIN same ON reach.other = same.id
), persons AS (
    SELECT id, min(other) AS master, count(*) AS accounts FROM reach GROUP BY 1
), orders AS (
    SELECT master, count(*) AS n FROM clean_orders JOIN persons ON customer_id = persons.id GROUP BY 1
)
SELECT id AS customer_id, master AS master_id, accounts, coalesce(n, 0) AS person_orders FROM persons LEFT JOIN orders USING (master)
