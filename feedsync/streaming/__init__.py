"""Structured Streaming jobs that keep state tables current from append-only logs."""
