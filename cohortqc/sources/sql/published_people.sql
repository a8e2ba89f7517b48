SELECT * EXCLUDE (source_file) FROM coerce_numeric
