"""Data I/O: schemas, input tables, CSV files, output tables and scratch storage."""
