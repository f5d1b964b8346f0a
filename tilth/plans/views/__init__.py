"""Views of the intermediate steps between the exports and the reports, for tracing data lineage."""
