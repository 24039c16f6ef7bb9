"""Outputs to external systems: search-index documents, time-series points and message topics."""
