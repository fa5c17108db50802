"""Composite jobs: standardization runs, ingestion runs, gated and merged loads."""
