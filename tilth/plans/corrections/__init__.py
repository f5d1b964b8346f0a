"""The main report corrected for the data quality issues found by the audits, and their impact."""
