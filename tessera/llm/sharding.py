"""Even shards by balanced label propagation.

Documents that are linked (here: members of one group) gather in one shard:
in each round they move towards the shard that holds most of their group, as
far as that shard's quota allows. Afterwards unlinked documents, and linked
ones only where a group exceeds its shard, fill the shards up to equal counts.
DataFrame operations only; groups are handled through counts per group and
shard, so a group of any size is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage

#: Rows numbered within one task, about.
NUMBERED_TOGETHER = 100_000


def assign(rows: DataFrame, shards: int, rounds: int = 10) -> DataFrame:
    """Put rows into ``shards`` shards whose counts differ by one at most.

    ``rows`` has a column ``group``; rows with equal groups are linked, null
    links nothing. Adds shard, slot (0, 1, ... without gaps within a shard)
    and linked. An empty table stays empty.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("group is not null and members > 1")
    draw = F.xxhash64(*rows.columns)
    marked = stage(rows.join(sizes, "group", "left").withColumns({"draw": draw, "home": F.pmod(draw, F.lit(shards)).cast("int")}), "shard-rows")
    total = marked.count()
    linked = marked.where("members is not null").groupBy("group", F.col("home").alias("shard")).agg(F.count(F.lit(1)).alias("held"))
    placed = _propagate(stage(linked, "shard-groups"), shards, total, rounds)
    return _level(_spread(marked, placed), shards, total).select(*rows.columns, "shard", "slot", "linked")


def _propagate(held: DataFrame, shards: int, total: int, rounds: int) -> DataFrame:
    """Move members of groups between shards: (group, shard, held) before and after.

    A shard offers its free places in proportion to the members that want to
    come, largest wish first by group; nobody moves to a shard holding fewer
    of its group, nor away from one that its group all but fills. Ends early when nobody moves.
    """
    quota = total // shards
    for number in range(rounds):
        load = held.groupBy("shard").agg(F.sum("held").alias("load"))
        every = held.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
        free = F.broadcast(every.join(load, "shard", "left").select("shard", (F.lit(quota) - F.coalesce("load", F.lit(0))).alias("free")))
        known = held.join(free, "shard")
        best = known.where(F.col("free") > quota // 20).groupBy("group").agg(F.max(F.struct("held", "free", "shard")).alias("best"))
        wishes = known.join(best, "group").where(
            (F.col("shard") != F.col("best.shard"))
            & (F.col("held") <= quota * 0.8)  # what a large group has filled stays
            & ((F.col("held") < F.col("best.held")) | ((F.col("held") == F.col("best.held")) & ((F.col("free") < F.col("best.free")) | (F.col("shard") < F.col("best.shard")))) | (F.col("free") < 0))
        )
        moves = wishes.select("group", "shard", F.col("best.shard").alias("to"), "held")
        wanted = moves.groupBy("to").agg(F.sum("held").alias("wanted"))
        open_share = wanted.join(free.withColumnRenamed("shard", "to"), "to").select("to", F.least(F.lit(1.0), F.col("free") / F.col("wanted")).alias("share"))
        # Where not all can come, whole groups are admitted by lot; a part of a group only if it is large itself.
        lot = F.pmod(F.xxhash64("group", F.lit(number)), F.lit(1 << 20)) / F.lit(1 << 20)
        part = F.when(F.col("share") >= 1, F.col("held")).when(F.col("held") > quota / 50, F.ceil(F.col("held") * F.col("share"))).when(lot < F.col("share"), F.col("held")).otherwise(0)
        granted = stage(moves.join(F.broadcast(open_share), "to").withColumn("moved", part.cast("long")).where("moved > 0"), "shard-moves")
        if granted.isEmpty():
            break
        change = granted.select("group", "shard", (-F.col("moved")).alias("held")).unionAll(granted.select("group", F.col("to").alias("shard"), F.col("moved").alias("held")))
        held = stage(held.unionAll(change).groupBy("group", "shard").agg(F.sum("held").alias("held")).where("held > 0"), "shard-groups")
    return held


def _spread(marked: DataFrame, held: DataFrame) -> DataFrame:
    """Give the members of each group to its shards, in proportion to what each shard holds of the group."""
    by_shard = F.sort_array(F.collect_list(F.struct("shard", "held")))  # one entry per shard at most
    shares = held.groupBy("group").agg(by_shard.alias("shares"), F.sum("held").alias("all"))
    lot = F.pmod(F.col("draw"), F.col("all"))
    upto = lambda k: F.aggregate(F.slice("shares", 1, k), F.lit(0).cast("long"), lambda a, x: a + x["held"])
    steps = F.transform("shares", lambda x, k: F.struct(upto(k + 1).alias("end"), x["shard"].alias("shard")))
    known = shares.select("group", "all", steps.alias("steps"))
    chosen = F.filter("steps", lambda s: s["end"] > lot)[0]["shard"]
    joined = marked.join(known, "group", "left")
    return joined.withColumns({"wish": F.coalesce(F.when(F.size("steps") == 1, F.col("steps")[0]["shard"]).otherwise(chosen), F.col("home")), "linked": F.col("all").isNotNull()})


def _numbered(rows: DataFrame, within: str, order: Column, total: int) -> DataFrame:
    """Number rows 0, 1, ... within ``within``, by ``order`` first, without a task that sees a whole shard."""
    parts = total // NUMBERED_TOGETHER + 1
    rows = rows.withColumns({"first": order, "part": F.pmod(F.shiftright("draw", 16), F.lit(parts))})
    counts = rows.groupBy(within, "first", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(within).orderBy("first", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(within, "first", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(within, "first", "part").orderBy("draw")) - 1
    return rows.withColumn("place", place).join(F.broadcast(offsets), [within, "first", "part"]).withColumn("number", F.col("place") + F.col("offset"))


def _level(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Move what exceeds a shard's share to shards with room, unlinked rows first."""
    numbered = stage(_numbered(rows, "wish", (~F.col("linked")).cast("int"), total), "shard-numbers")
    counts = numbered.groupBy(F.col("wish").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    every = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    due = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int")
    table = every.join(counts, "shard", "left").select("shard", F.coalesce("n", F.lit(0)).alias("n"), due.alias("due"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    over, room = F.greatest(F.col("n") - F.col("due"), F.lit(0)), F.greatest(F.col("due") - F.col("n"), F.lit(0))
    table = stage(table.select("*", F.coalesce(F.sum(over).over(before), F.lit(0)).alias("over"), F.coalesce(F.sum(room).over(before), F.lit(0)).alias("from"), room.alias("room")), "shard-table")
    own = F.broadcast(table.select(F.col("shard").alias("wish"), "due", "over"))
    joined = numbered.join(own, "wish")
    stays = joined.where("number < due").withColumns({"shard": F.col("wish"), "slot": F.col("number")})
    leaves = joined.where("number >= due").withColumn("turn", F.col("number") - F.col("due") + F.col("over"))
    gaps = F.broadcast(table.where("room > 0").select("shard", "from", "room", "n"))
    moved = leaves.join(gaps, (F.col("turn") >= F.col("from")) & (F.col("turn") < F.col("from") + F.col("room")))
    moved = moved.withColumn("slot", F.col("n") + F.col("turn") - F.col("from"))
    columns = [*rows.columns, "shard", "slot"]
    return stays.select(columns).unionAll(moved.select(columns))
