"""Ingestion, cleaning and validation of the source sheets."""
