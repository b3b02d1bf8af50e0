"""Effectful jobs: ingest, publish and sync runs over a workspace on shared storage."""
