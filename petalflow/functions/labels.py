"""Label text rules: missing-value tokens and canonical spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text fields read as missing from uploaded CSV files (pandas' default NA tokens,
# plus the empty field).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_missing_token(c: Column) -> Column:
    """True when the text is exactly one of the missing-value tokens."""
    return c.isin(*MISSING_TOKENS)


def is_missing_label(c: Column) -> Column:
    """A label is missing when null, empty or a missing-value token."""
    return c.isNull() | is_missing_token(c)


def canonical_label(c: Column) -> Column:
    """Leading and trailing Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", ""))
