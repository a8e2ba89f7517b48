"""License detection: MinHash retrieval of templates, verified by exact shingle containment."""
