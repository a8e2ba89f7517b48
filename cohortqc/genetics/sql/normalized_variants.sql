SELECT * EXCLUDE (f) FROM trimmed_alleles
