"""Normalization of manually entered text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, substring, when

from caseflow.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"

# Strings that represent a missing value in an export.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")


def normalize_activity(activity: ColumnOrName, lower: bool = True) -> Column:
    """Trim Unicode whitespace and, unless ``lower`` is false, lowercase the name."""
    name = as_column(activity)
    # Most names begin and end with a visible ASCII character; checking that is ten times cheaper than trimming.
    last_byte = substring(name.cast("binary"), -1, 1)
    is_trimmed = name.between("!", "~") & last_byte.between(b"!", b"~")
    trimmed = when(is_trimmed, name).otherwise(btrim(name, lit(WHITE_SPACE)))
    return F.lower(trimmed) if lower else trimmed


def is_missing(text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return true if ``text`` is null or exactly matches one of ``tokens``."""
    text = as_column(text)
    return text.isNull() | text.isin(*tokens)
