"""Array, map and JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tessera.functions._util import as_col


def array_pluck(col: Column | str, field: str) -> Column:
    """One field from each record of an array of structs."""
    return F.transform(as_col(col), lambda x: x[field])


def sorted_set(col: Column | str) -> Column:
    """Distinct array elements in ascending order."""
    return F.array_sort(F.array_distinct(as_col(col)))


def map_total(col: Column | str) -> Column:
    """Sum of the values of a map (0 for an empty map)."""
    return F.aggregate(F.map_values(as_col(col)), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))


def map_mean(col: Column | str) -> Column:
    """Mean of the known values of a map; null if there are none."""
    c = as_col(col)
    return F.try_divide(map_total(c).cast("double"), F.array_size(F.array_compact(F.map_values(c))))


def map_arg_max(col: Column | str) -> Column:
    """Key of the largest known value of a map; ties go to the smallest key."""
    known = F.filter(F.map_entries(as_col(col)), lambda e: e["value"].isNotNull())
    entries = F.transform(known, lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("key")))
    return F.array_min(entries)["key"]


def parse_json_records(col: Column | str, record_type: DataType | str) -> Column:
    """JSON array text to an array of records."""
    schema = ArrayType(record_type) if isinstance(record_type, DataType) else f"array<{record_type}>"
    return F.from_json(as_col(col), schema)


def patch_json_records(
    col: Column | str,
    record_type: str,
    append: Column | None = None,
    where=None,
    set_fields: dict | None = None,
) -> Column:
    """Parse a JSON array of records, append one, change fields of matching records, serialize again.

    ``where`` is a function from a record column to a condition; ``set_fields``
    maps field names to functions from the record to the new value. Null
    fields are left out of the JSON text, as ``to_json`` writes it.
    """
    records = parse_json_records(col, record_type)
    if append is not None:
        records = F.array_append(records, append)
    if where is not None and set_fields:

        def change(rec: Column) -> Column:
            out = rec
            for name, fn in set_fields.items():
                out = out.withField(name, F.when(where(rec), fn(rec)).otherwise(rec[name]))
            return out

        records = F.transform(records, change)
    return F.to_json(records)
