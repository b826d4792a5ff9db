"""Readers for delivered trip files and lookups, and the warehouse they are written to."""
