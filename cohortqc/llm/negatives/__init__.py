"""Exact hard-negative mining from labelled embeddings."""
