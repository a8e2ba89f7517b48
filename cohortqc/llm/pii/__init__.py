"""PII detection using regular expressions and a semi-Markov conditional random field."""
