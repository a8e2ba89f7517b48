"""Reusable DataFrame transformations for the study's jobs."""
