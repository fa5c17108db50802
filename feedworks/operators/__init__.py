"""DataFrame -> DataFrame operators: conforming, deduplication, quality, control and reports."""
