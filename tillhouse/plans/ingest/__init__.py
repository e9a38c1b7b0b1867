"""Ingestion jobs that load source system exports and API responses into the raw layer."""
