"""Jobs: whole runs over a folder of tables (ETL, load, reports, checks, dashboard)."""
