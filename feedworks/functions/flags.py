"""Yes/no flags written in many spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as true and as false, after trimming spaces and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def parse_flag(c: Column) -> Column:
    """Boolean from flag text; anything unrecognised is NULL.

    Only U+0020 spaces are trimmed, so a tab before ``yes`` is not a flag.
    A boolean input passes through its text form unchanged.
    """
    t = F.lower(F.trim(c.cast("string")))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
