"""Batch jobs that move articles through the raw, cleaned and curated zones."""
