"""Table operators: cleaning, reports, dashboard queries, quality checks, loading."""
