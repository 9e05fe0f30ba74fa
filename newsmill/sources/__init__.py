"""Readers for the article sources: JSON dumps, CSV exports and the live feed."""
