"""Spark jobs that turn cover-crop and tillage exports into watershed and state reports."""

__version__ = "0.2.0"
