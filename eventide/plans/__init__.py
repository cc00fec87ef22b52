"""Jobs of (spark, tables_dir): read the tables an operator needs and return its result."""
