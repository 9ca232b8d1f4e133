"""Data quality audits: referential integrity, duplicates, labels, validation and reconciliation."""
