"""Column expressions for parsing cells, calls, log key-value pairs and file names."""
