"""Column expressions for CSV cell parsing, column names, arithmetic and object paths."""
