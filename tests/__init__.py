"""Tests for the tilth library."""
