"""Workflows that run the operators and persist the results to the library's own tables."""
