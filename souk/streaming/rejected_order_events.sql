-- Reference SQL (DuckDB): refused records with their reason.
SELECT partition, "offset", reason FROM judged_events WHERE reason IS NOT NULL
