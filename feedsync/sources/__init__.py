"""Readers for the feed's inputs and state tables."""
