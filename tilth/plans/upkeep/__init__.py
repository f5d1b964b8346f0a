"""Incremental updates that apply new input to stored tables without a full rebuild."""
