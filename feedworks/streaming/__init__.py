"""Structured Streaming jobs: landed files to bronze, bronze to silver, and
database changes merged into silver.  Each keeps its progress in a
checkpoint folder, so it can be stopped and restarted at any point."""
