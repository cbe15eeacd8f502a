"""Lenient parsing of text columns into typed values.

All parsers are native column expressions (no Python UDFs) and never raise
under ANSI mode: bad input becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col

# Characters stripped from money text before it is read as a number.
MONEY_NOISE = r"[ $,]"

_DATETIME_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_money(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Money text such as ``$1,234.50`` or `` 12.00 `` to a decimal; empty or non-numeric gives null."""
    cleaned = F.regexp_replace(as_col(col), MONEY_NOISE, "")
    return cleaned.try_cast(f"decimal({precision},{scale})")


def parse_decimal(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decimal text to a decimal; empty or non-numeric text gives null."""
    return as_col(col).try_cast(f"decimal({precision},{scale})")


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt``; null when missing or not a real calendar date (``2024-02-30``)."""
    return F.try_to_date(as_col(col), fmt)


def parse_datetime(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null when blank or not a valid time.

    The text must have exactly that shape; it is then cast to
    ``timestamp_ntz``, which involves no time zone (so the value does not
    depend on the session zone) and gives null for impossible dates or
    times such as ``2024-02-30`` or ``25:70:00``.
    """
    c = as_col(col)
    return F.when(c.rlike(_DATETIME_SHAPE), c.try_cast("timestamp_ntz"))


def parse_timestamp(col: Column | str, fmt: str) -> Column:
    """Text in any ``fmt`` to a timestamp; bad input gives null."""
    return F.try_to_timestamp(as_col(col), F.lit(fmt))


def cast_to(col: Column | str, data_type: str, lenient: bool = False) -> Column:
    """Convert to ``data_type``; lenient conversion turns bad values into null instead of failing."""
    c = as_col(col)
    return c.try_cast(data_type) if lenient else c.cast(data_type)
