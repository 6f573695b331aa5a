"""Column expressions for line-oriented text: tokens, line classes and ids.

Whitespace is exactly space, tab, carriage return, line feed, form feed and
vertical tab. A token is a maximal run of other characters. All of this runs
as JVM expressions inside whole-stage code generation; no Python touches a
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes for the six whitespace characters and for everything else.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
TOKEN = "[^ \\t\\n\\x0B\\f\\r]+"
# An optional sign followed by ASCII digits only.
SIGNED_DIGITS = "^[+-]?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(value: str | Column) -> Column:
    """Array of the whitespace-separated tokens of ``value``."""
    return F.regexp_extract_all(col_of(value), F.lit(TOKEN), 0)


def is_blank(value: str | Column) -> Column:
    """True for a line holding only whitespace (or nothing)."""
    return F.size(tokens(value)) == 0


def parse_long(token: str | Column) -> Column:
    """The token as a signed 64-bit integer, or null unless it is one.

    Only an optional sign and ASCII digits are accepted, so ``1e3``, ``0x10``
    and blanks are rejected; leading zeros are fine and values outside the
    64-bit range give null.
    """
    t = col_of(token)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def word_count(value: str | Column) -> Column:
    return F.size(tokens(value))
