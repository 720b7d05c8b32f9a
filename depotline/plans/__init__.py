"""Models and jobs: raw, bronze, silver and gold tables, ingestion, refresh and reports."""
