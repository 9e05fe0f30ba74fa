"""Serving layer: lookups, the serving table, and database and CSV exports."""
