"""Pipeline jobs. Each job reads its input, composes operators and writes its outputs."""
