"""Ingestion of delivered files and combined export rows: inventory, casting, validation, repair."""
