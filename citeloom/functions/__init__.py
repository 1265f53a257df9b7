"""Column expressions shared by readers and operators."""

from citeloom.functions.ids import (
    INT32_TEXT,
    UUID_TEXT,
    DIGITS_TEXT,
    as_int32,
    as_year,
    as_uuid,
    empty_if_null,
    strip_trailing_cr,
)

__all__ = [
    "INT32_TEXT",
    "UUID_TEXT",
    "DIGITS_TEXT",
    "as_int32",
    "as_year",
    "as_uuid",
    "empty_if_null",
    "strip_trailing_cr",
]
