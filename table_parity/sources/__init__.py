"""Readers for source tables and writers for the library's internal tables."""
