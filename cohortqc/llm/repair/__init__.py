"""Repair the turn structure of conversations using dynamic programming over a grammar."""
