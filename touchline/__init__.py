"""Spark jobs that transform scraped club pages into staging tables, a relational model and reports."""
