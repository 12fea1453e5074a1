"""Jobs, the service cycle, named queries over a folder of tables, and their DuckDB check SQL."""
