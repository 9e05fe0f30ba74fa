"""Data quality checks, audits and reconciliation for deliveries and zones."""
