"""Text cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col

# Characters that separate words: space, tab, newline, carriage return, form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"
WORD_PATTERN = r"[^ \t\n\r\f]+"


def normalize_text(col: Column | str, lower: bool = False, upper: bool = False) -> Column:
    """Trim leading and trailing spaces; optionally change letter case."""
    c = F.trim(as_col(col))
    if lower:
        c = F.lower(c)
    if upper:
        c = F.upper(c)
    return c


def blank_to_null(col: Column | str) -> Column:
    """Null for an empty (or all-space) string, the value otherwise."""
    c = as_col(col)
    return F.when(F.trim(c) != "", c)


def clean_label(col: Column | str, upper: bool = False) -> Column:
    """Trimmed label, blank becomes null (optionally upper-cased)."""
    return blank_to_null(normalize_text(col, upper=upper))


def capitalize_word(col: Column | str) -> Column:
    """Trim, then capital first letter and the rest lower-case (``north `` -> ``North``)."""
    c = F.trim(as_col(col))
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def equals_ignore_case(col: Column | str, value: str) -> Column:
    """Trimmed, case-insensitive equality with ``value``."""
    return F.lower(F.trim(as_col(col))) == value.lower()


def contains_ignore_case(col: Column | str, fragment: str) -> Column:
    """True when the text contains ``fragment`` in any letter case."""
    return F.lower(as_col(col)).contains(fragment.lower())


def words(col: Column | str) -> Column:
    """Array of maximal runs of non-whitespace characters; empty strings never appear."""
    return F.array_remove(F.split(as_col(col), WORD_SEPARATORS), "")


def split_on_space(col: Column | str) -> Column:
    """Split on single spaces, keeping empty tokens between repeated spaces."""
    return F.split(as_col(col), " ")


def format_money(col: Column | str, symbol: str = "$") -> Column:
    """Currency symbol, thousands separators and two decimals (``$1,234.50``)."""
    return F.concat(F.lit(symbol), F.format_number(as_col(col), 2))


def format_label(template: str, *cols: Column | str) -> Column:
    """Report line from a printf-style template."""
    return F.format_string(template, *[as_col(c) for c in cols])
