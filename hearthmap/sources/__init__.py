"""Data ingestion, validation and storage."""
