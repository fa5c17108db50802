"""Text cleaning, phone and postal normalizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned text value may keep: a-z, 0-9, '_', '@', '.', '-' and
# white space (Java's \s: space, tab, line feed, vertical tab, form feed, CR).
CLEAN_TEXT_DROP = r"[^a-z0-9_\s@.\-]"


# White space as Java's \s knows it: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (no regular expression)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Trim U+0020 spaces, lower-case, then delete characters outside the kept set.

    Accented letters are deleted rather than folded, inner spaces are not
    collapsed and there is no second trim: ``"  O'Brien & Sons "`` becomes
    ``"obrien  sons"``.
    """
    return F.regexp_replace(F.lower(F.trim(c)), CLEAN_TEXT_DROP, "")


def phone_digits(c: Column) -> Column:
    """Keep ASCII digits only, in order; a value without digits becomes ``""``."""
    return F.regexp_replace(c, r"[^0-9]", "")


def postal_code(c: Column) -> Column:
    """Upper-case and delete all white space; hyphens and leading zeros stay."""
    return F.regexp_replace(F.upper(c), r"\s+", "")
