"""Column expressions used by the operators and jobs (all JVM-side, no UDFs)."""

from tessera.functions.collections import (
    array_pluck,
    map_arg_max,
    map_mean,
    map_total,
    parse_json_records,
    patch_json_records,
    sorted_set,
)
from tessera.functions.numeric import pearson, python_mod, round_half_up, safe_ratio
from tessera.functions.parsing import cast_to, parse_date, parse_datetime, parse_decimal, parse_money, parse_timestamp
from tessera.functions.text import (
    blank_to_null,
    capitalize_word,
    clean_label,
    contains_ignore_case,
    equals_ignore_case,
    format_label,
    format_money,
    normalize_text,
    split_on_space,
    words,
)
from tessera.functions.timeparts import (
    as_of_ntz,
    hours_between,
    is_after_time_of_day,
    month_start,
    relative_date,
    seconds_of_day,
    year_month_label,
)

__all__ = [
    "array_pluck",
    "as_of_ntz",
    "blank_to_null",
    "capitalize_word",
    "cast_to",
    "clean_label",
    "contains_ignore_case",
    "equals_ignore_case",
    "format_label",
    "format_money",
    "hours_between",
    "is_after_time_of_day",
    "map_arg_max",
    "map_mean",
    "map_total",
    "month_start",
    "normalize_text",
    "parse_date",
    "parse_datetime",
    "parse_decimal",
    "parse_json_records",
    "patch_json_records",
    "parse_money",
    "parse_timestamp",
    "pearson",
    "python_mod",
    "relative_date",
    "round_half_up",
    "safe_ratio",
    "seconds_of_day",
    "sorted_set",
    "split_on_space",
    "words",
    "year_month_label",
]
