-- Reference SQL (DuckDB): the vendor picker list.
SELECT id, name FROM clean_vendors ORDER BY name NULLS LAST, id
