"""Expression builders: text parsing, rule ladders, lookups and safe arithmetic.

Every builder works with ANSI mode on or off: bad text, bad dates and zero
divisors give null instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in a CSV export: optional sign, digits with an
# optional fraction, and an optional exponent.  NaN and Infinity are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Strip U+0020 spaces from both ends; tabs and U+3000 are kept."""
    return F.btrim(_col(c), F.lit(" "))


def parse_decimal(c: str | Column) -> Column:
    """Text to double; anything that is not a decimal number gives null.

    Surrounding spaces are allowed, exponents are numbers, NaN is not.
    """
    text = strip_spaces(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    """Text to int by way of a decimal number, truncated toward zero.

    ``'25.7'`` gives 25 and ``'1.0'`` gives 1; values outside the int range give null.
    """
    return parse_decimal(c).try_cast("int")


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; only a real calendar date in ``fmt`` parses, else null."""
    text = _col(c)
    guard = text.rlike(DATE_PATTERN) if fmt == "yyyy-MM-dd" else F.lit(True)
    return F.when(guard, F.try_to_date(text, fmt))


def parse_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp; only ``fmt`` parses, else null."""
    text = _col(c)
    guard = text.rlike(TIMESTAMP_PATTERN) if fmt == "yyyy-MM-dd HH:mm:ss" else F.lit(True)
    return F.when(guard, F.try_to_timestamp(text, F.lit(fmt)))


def month_start(c: str | Column) -> Column:
    """The first day of a month written ``yyyy-MM``; other text gives null."""
    text = _col(c)
    return F.when(text.rlike(MONTH_PATTERN), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))


def month_text(day: str | Column) -> Column:
    """The month of a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour of a timestamp (0 to 23), whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def null_outside(c: str | Column, low: float, high: float) -> Column:
    """Keep the value on [low, high], both ends included; else null."""
    col = _col(c)
    return F.when(col.between(low, high), col)


def valid_flag(predicate: Column) -> Column:
    """'valid' where the predicate holds, else 'invalid' (null included)."""
    return F.when(predicate, F.lit("valid")).otherwise(F.lit("invalid"))


def in_domain(c: str | Column, allowed: Iterable[Any]) -> Column:
    """Keep the value if it is one of ``allowed``; else null."""
    col = _col(c)
    return F.when(col.isin(list(allowed)), col)


def ladder(
    c: str | Column,
    steps: Sequence[tuple[float, Any]],
    default: Any,
    op: str = ">=",
) -> Column:
    """First matching ``(threshold, value)`` step wins; null input falls to ``default``."""
    col = _col(c)
    expr = None
    for threshold, value in steps:
        cond = {
            ">=": col >= threshold,
            ">": col > threshold,
            "<": col < threshold,
            "<=": col <= threshold,
        }[op]
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def lookup(c: str | Column, mapping: Sequence[tuple[Any, Any]], default: Any) -> Column:
    """Exact-match lookup; anything else, null included, gives ``default``."""
    col = _col(c)
    expr = None
    for key, value in mapping:
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half up on the decimal text of the value (Spark's ``round``)."""
    return F.round(_col(c), places)


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` as double; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
