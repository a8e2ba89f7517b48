"""Data quality audits for input that a run would otherwise ignore, drop or leave unvalidated."""
