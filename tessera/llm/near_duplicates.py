"""Near-duplicate documents: MinHash signatures joined coordinate by coordinate.

Each distinct shingle set posts its signature under every pair of coordinate
and value. Sets that share enough coordinates are candidates; a candidate is a
link only if the full sets are similar enough. Three things keep large groups
of near copies from producing all their pairs:

* equal sets are one node, however many documents have them;
* prefix filtering: of two signatures with T equal coordinates, one of the
  rarest (shared - T + 1) of each is among them, so only those are posted;
* each node is first compared with the most typical nodes of its postings, and
  postings whose nodes are then in one component are skipped. A node that is
  not linked with a typical text can only be linked with texts that share
  something the typical one lacks, or that are smaller, so only those are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import pieces
from tessera.llm.shingles import shingle_sets
from tessera.llm.staging import join_keys, stage, unused_name

#: Coordinates of a signature, and how many two candidates share at least. Sets
#: at the similarity of 0.75 share 24 of 32 on average, fewer than 11 once in ten million pairs.
COORDINATES = 32
MATCHES = 11
#: Similarity as a fraction: a link needs 100 * common >= 75 * all shingles.
PERCENT = 75
#: Text worked on at once. Hashing takes some fifty times as much memory while it runs.
PIECE_BYTES = 1 << 19
_STEPS = (np.random.default_rng(20).integers(1 << 62, size=COORDINATES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signatures of all rows (32-bit values); rows without shingles get zeros."""
    out = np.zeros((len(offsets) - 1, COORDINATES), np.int32)
    filled = np.diff(offsets) > 0
    if filled.any():
        for k, step in enumerate(_STEPS):
            least = np.minimum.reduceat((shingles * step) >> np.uint64(32), offsets[:-1][filled])
            out[filled, k] = least.astype(np.uint32).view(np.int32)
    return out


def describe(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key (a hash), n_shingles, node (digest of the shingle set; null without shingles), signature."""

    def run(batches):
        for part in pieces(batches, "text", PIECE_BYTES):
            shingles, offsets = shingle_sets(part.column("text"))
            sizes = np.diff(offsets)
            nodes = [hashlib.blake2b(shingles[a:b], digest_size=16).digest() if b > a else None for a, b in zip(offsets, offsets[1:])]
            values = pa.array(signatures(shingles, offsets).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * COORDINATES, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), lists],
                ["doc_id", "text_key", "n_shingles", "node", "signature"],
            )

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, "doc_id long, text_key long, n_shingles long, node binary, signature array<int>")


def _sets(documents: DataFrame, carriers: DataFrame) -> DataFrame:
    """Full shingle sets (node, shingles) of the nodes whose carriers (doc_id, text_key) are given; without an id, the text is found by its hash."""

    def run(batches):
        for part in pieces(batches, "text", PIECE_BYTES):
            shingles, offsets = shingle_sets(part.column("text"))
            nodes = [hashlib.blake2b(shingles[a:b], digest_size=16).digest() for a, b in zip(offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), lists], ["node", "shingles"])

    rows = join_keys(documents.select("doc_id", "text"), carriers.select("doc_id").distinct(), ["doc_id"], "left_semi")
    nameless = documents.where("doc_id is null").select(F.xxhash64("text").alias("text_key"), "text")
    nameless = join_keys(nameless, carriers.where("doc_id is null").select("text_key"), ["text_key"], "left_semi").dropDuplicates(["text_key"])
    return rows.select("text").unionAll(nameless.select("text")).mapInArrow(run, "node binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches):
        for batch in batches:
            one, other = batch.column("one"), batch.column("other")
            keep = []
            for k in range(batch.num_rows):
                x, y = one[k].values.to_numpy(), other[k].values.to_numpy()
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return joined.select("a", "b", "one", "other").mapInArrow(run, "a binary, b binary")


def _equal_coordinates(one: str, other: str) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: (x == y).cast("int")), F.lit(0), lambda a, x: a + x)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node, component (the least node reachable).

    Labels spread along links and jump to their own label's label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = stage(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = labels.join(up, "component").join(near, "node").select("node", F.least("above", "near").alias("component"), F.col("component").alias("old"))
        new = stage(new, "labels")
        changed = not new.where("component != old").isEmpty()
        labels = new.drop("old")
        if not changed:
            return labels


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` after further links (a, b), without going over the earlier links again.

    Whole components are linked, each under its least node; nodes without a
    component so far stand for themselves.
    """
    label = {end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")) for end in ("a", "b")}
    ends = links.join(label["a"], "a", "left").join(label["b"], "b", "left")
    between = ends.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")).where("a != b")
    joined = components(between)
    moved = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("above")), "component", "left")
    moved = moved.select("node", F.coalesce("above", "component").alias("component"))
    return stage(moved.unionAll(joined.join(groups, "node", "left_anti").select("node", "component")), "near-groups")


def link(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups: doc_id, text_key, n_shingles, component_id, kept; one row per row of ``documents``.

    component_id is the smallest doc_id reachable over links, kept whether
    that is the row's own. Texts without words link with nothing. Rows that
    repeat a doc_id with another text take part with each text; null ids are
    passed over when the smallest is sought. Of a group without any id, one
    text is kept.
    """
    described = stage(describe(documents), "near-described")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    nodes = stage(nodes, "near-nodes")
    postings = _postings(nodes)
    suspects = stage(nodes.join(postings.select("node").distinct(), "node", "left_semi"), "near-suspects")
    sets = stage(_sets(documents, suspects), "near-sets")
    heads = _compared(_typical(postings), suspects).where(F.col("equal") >= MATCHES)
    closest = heads.groupBy("a").agg(F.max(F.struct("equal", "b")).alias("top")).select("a", "top.b")
    links = stage(_confirmed(stage(closest, "near-candidates"), sets), "near-links")
    groups = components(links)
    outside = _outside(postings, groups, sets)
    joining = stage(outside.where(f"100 * common >= {PERCENT} * (n + m - common)").select("a", "b"), "near-links")
    if not joining.isEmpty():
        groups = merged(groups, joining)
        outside = _outside(postings, groups, sets)
    pairs = _compared(_remaining(postings, outside, groups, sets), suspects).where(F.col("equal") >= MATCHES)
    more = stage(_confirmed(stage(pairs.select("a", "b"), "near-candidates"), sets), "near-links")
    if not more.isEmpty():
        groups = merged(groups, more)
    members = nodes.select("node", "doc_id", "text_key").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("text_key").alias("least_key"))
    named = members.drop("text_key").join(least, "component").select("node", "component_id", "least_key")
    result = described.drop("signature").join(named, "node", "left")
    result = result.withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    chosen = F.col("component_id").isNotNull() | F.col("node").isNull() | (F.col("text_key") == F.col("least_key"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & chosen
    return result.select("doc_id", "text_key", "n_shingles", "component_id", kept.alias("kept"))


def _postings(nodes: DataFrame) -> DataFrame:
    """The rarest coordinate-value pairs of each node that can have a partner: key, node, n, weight.

    ``weight`` adds up how common a node's values are: the text most like its near copies has the most.
    """
    spread = nodes.select("node", "n", F.posexplode("signature").alias("coordinate", "value"))
    key = F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF))
    spread = spread.select("node", "n", key.alias("key"))
    common = spread.groupBy("key").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    shared = spread.join(common, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("nodes", "key"))).alias("keys"))
    shared = shared.where(F.size("keys") >= MATCHES)
    weight = F.aggregate("keys", F.lit(0).cast("long"), lambda a, x: a + x["nodes"])
    rarest = F.slice("keys", F.lit(1), F.size("keys") - MATCHES + 1)
    return stage(shared.select("node", "n", weight.alias("weight"), F.explode(rarest).alias("item")).select("item.key", "node", "n", "weight"), "near-postings")


def _typical(postings: DataFrame) -> DataFrame:
    """Pairs of each node and the heaviest node of its postings."""
    heads = postings.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("head"))
    pairs = postings.join(heads, "key").where(F.col("node") != F.col("head.node"))
    return pairs.select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()


def _compared(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) with their number of equal coordinates."""
    one = nodes.select(F.col("node").alias("a"), F.col("signature").alias("one"))
    other = nodes.select(F.col("node").alias("b"), F.col("signature").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", _equal_coordinates("one", "other").alias("equal"))


def _named(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the component of their node and its number of nodes."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    rows = rows.join(groups.join(sizes, "component"), "node", "left")
    return rows.withColumns({"component": F.coalesce("component", "node"), "size": F.coalesce("size", F.lit(1))})


def _representatives(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The most typical node of every component (component, b) from its members (component, node, weight).

    That is the heaviest one; of several, the one whose shingles most of the others have.
    """
    most = members.groupBy("component").agg(F.max("weight").alias("weight"))
    heaviest = members.join(most, ["component", "weight"]).select("component", "node")
    tied = heaviest.groupBy("component").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    tied = stage(tied, "near-heaviest")
    several = stage(heaviest.join(tied.where("low != high").select("component"), "component", "left_semi"), "near-tied")
    single = stage(several.join(sets, "node").select("component", "node", F.explode("shingles").alias("shingle")), "near-tied-shingles")
    held = single.groupBy("component", "shingle").agg(F.count(F.lit(1)).alias("nodes"))
    scores = single.join(held, ["component", "shingle"]).groupBy("component", "node").agg(F.sum("nodes").alias("score"))
    best = scores.groupBy("component").agg(F.max(F.struct("score", "node")).alias("top")).select("component", F.col("top.node").alias("b"))
    return tied.where("low = high").select("component", F.col("low").alias("b")).unionAll(best)


def _outside(postings: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes that share a posting with a larger component, beside that component's most typical node.

    Returns a, ca (its component), b (the typical node), n and m (their
    numbers of shingles), common (those in both) and extras (those that b lacks).
    """

    def run(batches):
        for batch in batches:
            figures, extras = [], []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = one.values.to_numpy(), other.values.to_numpy()
                more = np.setdiff1d(x, y, assume_unique=True)
                figures.append((len(x), len(y), len(x) - len(more)))
                extras.append(more)
            counts = [pa.array(column, pa.int64()) for column in zip(*figures, strict=True)] or [pa.array([], pa.int64())] * 3
            columns = [*(batch.column(name) for name in ("a", "ca", "b")), *counts, pa.array(extras, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "ca", "b", "n", "m", "common", "extras"])

    named = stage(_named(postings, groups), "near-named")
    largest = named.groupBy("key").agg(F.max(F.struct("size", "component")).alias("top"))
    meets = named.join(largest, "key").where("component != top.component").groupBy("node", "component", "top").agg(F.count(F.lit(1)).alias("keys"))
    chosen = meets.groupBy("node", "component").agg(F.max(F.struct("keys", "top")).alias("best"))
    chosen = stage(chosen.select(F.col("node").alias("a"), F.col("component").alias("ca"), F.col("best.top.component").alias("component")), "near-chosen")
    members = named.select("component", "node", "weight").distinct().join(chosen.select("component").distinct(), "component", "left_semi")
    pairs = chosen.join(_representatives(members, sets), "component")
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return stage(joined.select("a", "ca", "b", "one", "other").mapInArrow(run, "a binary, ca binary, b binary, n long, m long, common long, extras array<long>"), "near-outside")


def _remaining(postings: DataFrame, outside: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair from different components that could still be linked.

    Of two such nodes in a posting, at least one is outside the posting's
    largest component. Call it a; ``outside`` compares it with a typical text
    h. Let a have n shingles, c of them in h. A link with a node of m shingles
    takes 3/7 (n + m) common ones. At most c of these are in h, so either m is
    at most 7/3 c - n, or a shingle of a that h lacks is shared. The first
    kind is matched by posting and band of size, the second by shingle; those
    are tried from the rarest on, while enough others follow for a link.
    """
    named = _named(postings, groups).select("key", "n", F.col("node").alias("b"), F.col("component").alias("cb"))
    mixed = named.groupBy("key").agg(F.min("cb").alias("low"), F.max("cb").alias("high")).where("low != high").select("key")
    named = stage(named.join(mixed, "key", "left_semi"), "near-open")

    least = F.ceil(F.col("n") * PERCENT / 100)
    most = F.least(F.floor(F.col("common") * (100 + PERCENT) / PERCENT + 1e-6) - F.col("n"), F.floor(F.col("n") * 100 / PERCENT))
    band = lambda size: F.floor(F.log(size.cast("double")) / F.log(F.lit(1.05)))
    smaller = outside.select("a", "ca", least.alias("least"), most.alias("most")).where("most >= least")
    smaller = smaller.withColumn("band", F.explode(F.sequence(band(F.col("least")), band(F.col("most")))))
    smaller = smaller.join(named.select("key", F.col("b").alias("a")), "a")
    by_size = smaller.join(named.withColumn("band", band(F.col("n"))), ["key", "band"]).where("ca != cb and n between least and most")

    extras = outside.select("a", "ca", "n", "common", F.explode("extras").alias("shingle"))
    known = join_keys(sets, stage(named.select(F.col("b").alias("node"), "cb").distinct(), "near-open-nodes"), ["node"], "inner")
    held = known.select(F.col("node").alias("b"), "cb", F.size("shingles").alias("m"), F.explode("shingles").alias("shingle"))
    held = stage(held.join(extras.select("shingle").distinct(), "shingle", "left_semi"), "near-held")
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("nodes"), F.min("cb").alias("low"), F.max("cb").alias("high")).where("low != high")
    rare = extras.join(shared.select("shingle", "nodes"), "shingle").groupBy("a", "ca", "n", "common").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "shingle"))).alias("found")
    )
    rare = rare.select("a", "ca", "n", (F.col("common") + F.size("found")).alias("reach"), F.posexplode("found").alias("before", "item"))
    rare = rare.select("a", "ca", "n", (F.col("reach") - F.col("before")).alias("reach"), "item.shingle")
    rare = rare.where(F.col("reach") * (100 + PERCENT) >= PERCENT * (F.col("n") + least))
    able = f"{100 + PERCENT} * reach >= {PERCENT} * (n + m) and 100 * m >= {PERCENT} * n and 100 * n >= {PERCENT} * m"
    by_shingle = rare.join(held, "shingle").where(f"ca != cb and {able}")
    pairs = by_size.select("a", "b").unionAll(by_shingle.select("a", "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def without_copies(documents: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, with all columns; a row that occurs twice stays once."""
    id_key, text_key = keys = [unused_name(documents, name) for name in ("id_key", "text_key")]
    key = {id_key: F.coalesce("doc_id", F.lit(-(2**63))), text_key: F.xxhash64("text")}
    found = link(documents).withColumnRenamed("text_key", text_key).withColumn(id_key, key[id_key]).groupBy(*keys).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    found = stage(found.where("not kept or rows > 1"), "near-dropped")
    rows = documents.withColumns(key)
    single = join_keys(rows, found.select(*keys), keys, "left_anti")
    repeated = join_keys(rows, found.where("kept").select(*keys), keys, "left_semi")
    return single.unionAll(repeated.dropDuplicates(keys)).select(documents.columns)
