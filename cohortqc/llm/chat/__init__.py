"""Normalize chat records of various layouts to canonical turns and render them as training text."""
