"""Ingest a raw CSV delivery into validated, typed tables."""
