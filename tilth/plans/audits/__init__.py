"""Data quality audits of report inputs: duplicates, revisions, label variants and coverage gaps."""
