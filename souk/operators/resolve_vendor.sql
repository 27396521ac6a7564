-- Reference SQL (DuckDB): lowest id among vendors named like raw vendor 7's first row.
WITH chosen AS (
    SELECT name FROM (SELECT name, row_number() OVER () AS pos FROM raw_vendors) WHERE pos = (
        SELECT min(pos) FROM (SELECT id, row_number() OVER () AS pos FROM raw_vendors) WHERE id = 7)
)
SELECT min(v.id) AS vendor_id
FROM clean_vendors v JOIN chosen c ON v.name = c.name
WHERE c.name <> 'All Vendors'
HAVING min(v.id) IS NOT NULL
