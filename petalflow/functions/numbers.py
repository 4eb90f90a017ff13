"""Numbers in text, as CSV files hold them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^(?i)[+-]?(inf|infinity)$"


def parse_number(text: Column) -> Column:
    """A double from CSV text: sign, decimals, exponent, or a signed inf/Infinity; else null."""
    inf = F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(text.rlike(_NUMBER), text.try_cast("double"))
            .when(text.rlike(_INFINITY), inf))


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
