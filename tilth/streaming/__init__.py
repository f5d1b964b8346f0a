"""Streaming jobs that maintain tables from exports and cost-share records.

Exports can arrive days or weeks late and must still be processed, so no stream uses a watermark.
Each stream stores its checkpoint next to its tables and restarts without data loss or duplicates.
"""
