"""Structured Streaming jobs and stateful per-key streaming operators."""
