"""Number-to-text rendering used by messages, cards and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.rules import DASH


def finite(value: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(None)).otherwise(value)


def fixed(value: Column, decimals: int = 1) -> Column:
    """C printf '%.<d>f' of a double: exact binary value, half-even, no grouping."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def with_unit(value: Column, unit: str, decimals: int = 1) -> Column:
    """'<fixed><unit>', or a dash alone when the reading is missing."""
    return F.coalesce(F.concat(fixed(value, decimals), F.lit(unit)), F.lit(DASH))


def shortest_decimal(value: Column) -> Column:
    """Shortest round-trip decimal text with at least one fractional digit.

    56.0 -> '56.0', -12.25 -> '-12.25', 0.0005 -> '0.0005' (never exponent form).
    """
    text = value.cast("string")
    plain = text.try_cast("decimal(38,19)").cast("string")
    trimmed = F.regexp_replace(plain, r"(\.\d*?[1-9])0+$|\.0+$", "$1")
    trimmed = F.when(trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    return F.when(value.isNull(), None).when(text.contains("E") & plain.isNotNull(), trimmed).otherwise(text)
