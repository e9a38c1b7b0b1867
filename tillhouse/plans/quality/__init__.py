"""Data quality tests, monitors and reconciliations."""
