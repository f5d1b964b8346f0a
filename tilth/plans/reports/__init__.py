"""The published watershed, district and state reports."""
