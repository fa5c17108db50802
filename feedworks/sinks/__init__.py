"""Table layout, writes with observed counts, and the run audit."""

from feedworks.sinks.lakehouse import Lakehouse
from feedworks.sinks.writes import append_counted, replace_partitions

__all__ = ["Lakehouse", "append_counted", "replace_partitions"]
