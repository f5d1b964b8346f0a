"""Descriptive analyses of practice adoption across regions and years."""
