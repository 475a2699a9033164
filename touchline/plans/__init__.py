"""End-to-end ETL jobs: scrape, load, merge, repair and export."""
