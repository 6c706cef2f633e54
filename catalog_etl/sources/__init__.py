"""Readers: recorded tables, staged JSON array files, and the catalogue API."""
