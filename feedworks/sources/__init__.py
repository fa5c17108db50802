"""Readers: given tables, CSV lines, configured sources, JDBC and incremental loads."""
