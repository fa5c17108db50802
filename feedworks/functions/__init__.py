"""Column-level normalizers: each takes a Column and returns a Column.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; NULL in gives NULL out.
"""

from feedworks.functions.flags import parse_flag
from feedworks.functions.numeric import parse_currency, text_to_double, text_to_int
from feedworks.functions.semantic import SEMANTIC_RULES, apply_semantic_tags, semantic_rule
from feedworks.functions.temporal import (
    has_zone_suffix,
    parse_timestamp,
    text_to_date,
    wall_time_to_utc,
)
from feedworks.functions.text import clean_text, phone_digits, postal_code, strip_ws

__all__ = [
    "SEMANTIC_RULES",
    "clean_text",
    "has_zone_suffix",
    "parse_flag",
    "parse_timestamp",
    "phone_digits",
    "postal_code",
    "semantic_rule",
    "strip_ws",
    "text_to_date",
    "text_to_double",
    "text_to_int",
    "wall_time_to_utc",
]
