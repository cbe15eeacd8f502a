"""Row changes as bulk transformations: current table and changes in, next table out.

The caller stores the result at a new location or snapshot; nothing here
writes or deletes files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; columns they omit are null, columns the target lacks are an error."""
    unknown = [c for c in rows.columns if c not in target.columns]
    if unknown:
        raise ValueError(f"the table has no columns {unknown}")
    return target.unionByName(rows, allowMissingColumns=True)


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column | object]) -> DataFrame:
    """Add columns the rows omit, with a constant or expression; explicit nulls in present columns stay null."""
    missing = {c: (v if isinstance(v, Column) else F.lit(v)) for c, v in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def update_where(
    df: DataFrame,
    cond: Column,
    set_values: Mapping[str, Column],
    touch: str | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Set columns on all rows where ``cond`` is true, evaluating every new value against the old row.

    With ``touch``, rows whose values really changed (null-safe comparison)
    get ``as_of`` in that column; other rows keep its old value (or null when
    the column is new).
    """
    matched = F.coalesce(cond, F.lit(False))
    new_values = {c: F.when(matched, v).otherwise(F.col(c)) for c, v in set_values.items()}
    out = df.select(*[new_values.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns])
    if touch:
        changed = None
        for c, v in set_values.items():
            diff = ~v.eqNullSafe(F.col(c))
            changed = diff if changed is None else (changed | diff)
        old_touch = F.col(touch) if touch in df.columns else F.lit(None)
        stamp = F.when(matched & changed, as_of).otherwise(old_touch)
        out = df.select(
            *[new_values.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns if c != touch],
            stamp.cast("timestamp_ntz").alias(touch),
        )
    return out


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def delete_cascade(
    parent: DataFrame,
    key: str,
    cond: Column,
    children: Mapping[str, tuple[DataFrame, str]],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parents matching ``cond`` and, in every child table, the rows that refer to them.

    Returns the remaining parent rows and the remaining rows of each child.
    """
    deleted = parent.filter(F.coalesce(cond, F.lit(False))).select(F.col(key).alias("_dk")).distinct()
    remaining = {}
    for name, (child, fk) in children.items():
        remaining[name] = child.join(deleted, child[fk] == deleted["_dk"], "left_anti")
    return delete_where(parent, cond), remaining


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    insert: Sequence[str] | None = None,
) -> DataFrame:
    """Update listed columns on a key match and insert unmatched source rows.

    Presence markers (not values) decide matches, so a null in the source
    overwrites. Unlisted columns keep their target value on update and are
    null on insert. Null keys never match. The source must hold one row per
    key (see ``assert_unique``).
    """
    cols = target.columns
    value_cols = [c for c in cols if c not in keys]
    update = list(update) if update is not None else [c for c in value_cols if c in source.columns]
    insert = list(insert) if insert is not None else [c for c in cols if c in source.columns]
    t = target.select(*[F.col(f"`{c}`").alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s_cols = [c for c in source.columns if c in cols]
    s = source.select(*[F.col(f"`{c}`").alias(f"s_{c}") for c in s_cols], F.lit(True).alias("_in_s"))
    on = None
    for k in keys:
        part = F.col(f"t_{k}") == F.col(f"s_{k}")
        on = part if on is None else on & part
    j = t.join(s, on, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    out = []
    for c in cols:
        dtype = target.schema[c].dataType
        if c in keys:
            expr = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        else:
            on_update = F.col(f"s_{c}") if c in update and c in s_cols else F.col(f"t_{c}")
            on_insert = F.col(f"s_{c}") if c in insert and c in s_cols else F.lit(None)
            expr = F.when(in_t & in_s, on_update).when(in_t, F.col(f"t_{c}")).otherwise(on_insert)
        out.append(expr.cast(dtype).alias(c))
    return j.select(*out)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise when some key occurs twice (one small job; stops at the first duplicate)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} holds duplicate keys {list(keys)}: {dup[0].asDict()}")


@dataclass(frozen=True)
class OnConflict:
    """What becomes of a column when a key gets further rows.

    ``reduce`` aggregates the new rows of a key, given the column and the
    load order; ``merge`` combines the stored value with the result.
    """

    reduce: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _last(value: Column, order: Column) -> Column:
    return F.max_by(F.struct(value.alias("v")), order)["v"]


#: The last new value wins, null included.
REPLACE = OnConflict(_last, lambda old, new: new)
#: The first value that is not null stays.
KEEP_FIRST = OnConflict(lambda value, order: F.min_by(value, F.when(value.isNotNull(), order)), F.coalesce)
SMALLEST = OnConflict(lambda value, order: F.min(value), F.least)
LARGEST = OnConflict(lambda value, order: F.max(value), F.greatest)
#: Values add up; null adds nothing.
ADD = OnConflict(lambda value, order: F.sum(value), lambda old, new: F.coalesce(old + new, old, new))


def insert_on_conflict(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    update: Mapping[str, OnConflict | Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Insert ``rows`` one after the other in ``order``; a row whose key is there already updates it instead.

    ``update`` says how each column changes on a conflict: by a rule such as
    KEEP_FIRST, or by a function of the stored and the new row (both structs),
    for instance ``lambda old, new: F.when(new.price < old.price, new.seller).otherwise(old.seller)``.
    Columns it does not name keep the value of the first row. Without
    ``update`` the last row replaces all columns.

    A key's new rows are first reduced to one, column by column, with partial
    aggregates, so a key with very many rows needs no large group. The outcome
    equals row-by-row inserts for the rules above. A function sees the new row
    after that reduction, where columns without a rule hold the last value.
    ``target`` has one row per key; rows with a null key are left out, as no
    key can match them.
    """
    columns = [c for c in target.columns if c not in keys]
    update = {c: REPLACE for c in columns} if update is None else update
    ordering = F.struct(*[as_col(o) for o in order])
    first = OnConflict(lambda value, by: F.min_by(F.struct(value.alias("v")), by)["v"], lambda old, new: old)
    rules = {c: update.get(c, first) for c in columns}
    rules = {c: r if isinstance(r, OnConflict) else OnConflict(_last, None) for c, r in rules.items()}
    known = rows.dropna(subset=list(keys))
    value = lambda c: (F.col(f"`{c}`") if c in rows.columns else F.lit(None)).cast(target.schema[c].dataType)
    new = known.groupBy(*keys).agg(*[rules[c].reduce(value(c), ordering).alias(c) for c in columns])
    whole = lambda df, name: df.select(*keys, F.struct(*target.columns).alias(name))
    both = whole(target, "_old").join(whole(new, "_new"), list(keys), "full_outer")
    old_row, new_row = F.col("_old"), F.col("_new")

    def merged(c: str) -> Column:
        rule = rules[c]
        value = rule.merge(old_row[c], new_row[c]) if rule.merge else update[c](old_row, new_row)
        return F.when(old_row.isNull(), new_row[c]).when(new_row.isNull(), old_row[c]).otherwise(value)

    return both.select(*[F.col(c) if c in keys else merged(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])


def number_rows(df: DataFrame, order: Sequence[Column | str], start: int = 1, out: str = "row_number") -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` in ``order``, without funnelling rows into one task.

    The sorted rows get partition-local positions from
    ``monotonically_increasing_id`` (partition index in the high bits), the
    table is checkpointed so those positions are stable, and each partition
    is shifted by the row counts of the partitions before it (one small row
    per partition).
    """
    from pyspark.sql import Window

    from tessera.sources.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[as_col(o) for o in order]).withColumn("_mono", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftright(F.col("_mono"), 33)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ordered.join(F.broadcast(offsets), pid == F.col("_pid"), "inner")
    return numbered.withColumn(out, F.lit(start) + F.col("_off") + local).drop("_mono", "_pid", "_off")


def assign_ids(target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[Column | str], start: int = 1) -> DataFrame:
    """Auto-increment: give ``rows`` consecutive ids after the target's largest id (or from ``start``)."""
    top = target.agg(F.max(id_col)).collect()[0][0]
    first = start if top is None else int(top) + 1
    return number_rows(rows, order, first, id_col)


def _first_key(df: DataFrame, cond: Column, key: str, order: Sequence[Column | str]) -> DataFrame:
    chosen = df.filter(F.coalesce(cond, F.lit(False))).orderBy(*[as_col(o) for o in order]).limit(1)
    return chosen.select(F.col(key).alias("_first_key"))


def update_first(
    df: DataFrame, cond: Column, set_values: Mapping[str, Column], key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Change at most one row: the first row in ``order`` matching ``cond`` (``updateOne``, ``UPDATE ... LIMIT 1``)."""
    one = F.broadcast(_first_key(df, cond, key, order).withColumn("_hit", F.lit(True)))
    marked = df.join(one, df[key] == one["_first_key"], "left").drop("_first_key")
    return update_where(marked, F.col("_hit"), set_values).drop("_hit")


def delete_first(df: DataFrame, cond: Column, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Remove at most one row: the first in ``order`` matching ``cond`` (``deleteOne``)."""
    one = F.broadcast(_first_key(df, cond, key, order))
    return df.join(one, df[key] == one["_first_key"], "left_anti")


def full_join_distinct(left: DataFrame, right: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Full outer join written as LEFT JOIN UNION RIGHT JOIN: equal output rows collapse."""
    return left.join(right, list(on), "full_outer").select(*cols).distinct()
