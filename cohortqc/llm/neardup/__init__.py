"""Near-duplicate detection with MinHash LSH, a sequential Bayesian test and exact verification."""
