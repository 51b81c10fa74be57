"""Ingestion from the planner and tracker APIs: fetching pages, reading landed tables and parsing their JSON."""
