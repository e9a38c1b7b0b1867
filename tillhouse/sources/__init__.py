"""All file I/O: input feeds, landed CSV and JSON, table contracts and stored tables."""
