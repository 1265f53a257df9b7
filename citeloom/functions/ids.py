"""Id parsing and normalisation as built-in column expressions (no UDFs).

Patterns are anchored with ``^`` and ``\\z``: Spark's ``rlike`` searches, and
``$`` would also match before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal 32-bit integer text: optional minus sign, digits only, leading zeros allowed.
INT32_TEXT = r"^-?[0-9]+\z"
# A year: digits only.
DIGITS_TEXT = r"^[0-9]+\z"
# UUID text: 8-4-4-4-12 hexadecimal digits, any case.
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return (lines of CRLF files)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def as_int32(c: Column | str) -> Column:
    """The 32-bit integer a text spells, or null when it is not one."""
    c = _col(c)
    return F.when(c.rlike(INT32_TEXT), c.try_cast("int"))


def as_year(c: Column | str) -> Column:
    """A year written with digits only, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("int"))


def as_uuid(c: Column | str) -> Column:
    """Lower-cased UUID text, or null when the text is not a UUID."""
    c = _col(c)
    return F.when(c.rlike(UUID_TEXT), F.lower(c))


def empty_if_null(c: Column | str, element_type: str) -> Column:
    """The array itself, or an empty array of ``element_type`` when null."""
    return F.coalesce(_col(c), F.array().cast(f"array<{element_type}>"))
