"""Schemas, readers and writers for input tables, CSV files and the stored model."""
