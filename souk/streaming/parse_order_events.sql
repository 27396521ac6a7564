-- Reference SQL (DuckDB): the decoded topic.
SELECT * FROM parsed_events
