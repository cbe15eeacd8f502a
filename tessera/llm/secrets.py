"""Secret scans over versioned text with a ledger of blobs already scanned.

Every version of every path is addressed by the SHA-256 of its content. Only
pairs of blob and rule version that the ledger lacks are scanned, once each;
the findings are then joined back to all paths and versions with that content.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import pieces
from tessera.llm.staging import join_keys, stage, unused_name

#: Change this whenever a rule changes, so that known blobs are scanned again.
RULE_VERSION = "3"

# A private key is its BEGIN line with what follows of header lines, base64 and the END line; prose after a BEGIN line is no part of it.
# Between the lines can stand line ends, also written as \n, quotes and other signs, and a few short runs such as line numbers.
_SIGN = r"(?:\\[rnt]|<br\s*+/?>|[^A-Za-z0-9+/=<\\-]|[<\\]|-(?!-))"
_BETWEEN = rf"{_SIGN}*+(?:[A-Za-z0-9+/=]{{1,4}}+{_SIGN}++){{0,3}}"
_LINE_END = r"[ \t]*+(?:\r?\n|\\r\\n|\\n)[ \t]*+"
_KEY_HEADERS = rf"(?:{_BETWEEN}(?:Proc-Type|DEK-Info):\s*+[\w,-]++|{_LINE_END}[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+"
_KEY_END = rf"{_BETWEEN}-{{5,}}END [A-Z ]*PRIVATE KEY-----"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    rf"{_KEY_HEADERS}(?:(?:{_LINE_END})++[A-Za-z0-9+/]++={{0,2}})*+{_KEY_END}"  # short lines are base64 if the END line follows
    rf"|{_KEY_HEADERS}(?:{_BETWEEN}[A-Za-z0-9+/]{{40,}}+={{0,2}})++"
    rf"(?:(?:{_BETWEEN}[A-Za-z0-9+/]++={{0,2}})?{_KEY_END}|{_BETWEEN}(?=[A-Za-z]*[0-9+/=])[A-Za-z0-9+/]{{8,}}+={{0,2}})?"
    r")?"
)

# kind: (pattern, group whose length counts, least length); a match that is too short is dropped.
BASE_RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
MORE_RULES = {
    "private_key": (re.compile(_PRIVATE_KEY), 0, 1),
    "code_host": (re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}"), 0, 1),
    "web_token": (re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 0, 1),
}
KINDS = [*BASE_RULES, *MORE_RULES]
# The runs of 16 and more characters are exactly the matches that the rule keeps.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def find(text: str) -> list[dict]:
    """All findings of a text, by start and then by kind: code points, end exclusive."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate((BASE_RULES | MORE_RULES).items()):
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Scanned blobs: blob, rules, findings. A ledger that does not exist yet is empty."""
    schema = f"blob binary, findings {FINDINGS}, rules string"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan(versions: DataFrame, paths: list[str], ledger_path: str, rules: str = RULE_VERSION) -> DataFrame:
    """Findings of every row of ``versions`` (its ``paths`` columns and ``text``), scanning new content only.

    Null texts count as empty. Repeated rows are returned as often as they
    occur. Returns the ``paths`` columns, blob and findings; the ledger at
    ``ledger_path`` gains one row per blob scanned.
    """
    spark = versions.sparkSession
    rows = versions.select(*paths, F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"blob": F.unhex(F.sha2("text", 256)), "place": F.xxhash64(*paths)})
    addressed = stage(rows.drop("text"), "secret-versions")
    known = read_ledger(spark, ledger_path).where(F.col("rules") == rules)
    # One row carries the text of a blob; should two places share a hash, both are scanned, alike.
    carriers = addressed.groupBy("blob").agg(F.min("place").alias("place")).join(known, "blob", "left_anti")
    carriers = stage(carriers, "secret-unseen")
    others = stage(addressed.select("blob", "place").distinct().join(carriers, ["blob", "place"], "left_anti"), "secret-seen")
    # Either list says which rows to scan; with the shorter one, fewer texts move.
    listed, how = (carriers, "left_semi") if carriers.count() <= others.count() else (others, "left_anti")
    unseen = join_keys(rows, listed, ["blob", "place"], how)

    def search(batches):
        for part in pieces(batches, "text", 1 << 19):
            found = [find(text) for text in part.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("blob"), pa.array(found, kind)], ["blob", "findings"])

    scanned = unseen.select("blob", "text").mapInArrow(search, f"blob binary, findings {FINDINGS}")
    scanned.withColumn("rules", F.lit(rules)).write.mode("append").parquet(ledger_path)
    found = read_ledger(spark, ledger_path).where((F.col("rules") == rules) & (F.size("findings") > 0))
    found = found.groupBy("blob").agg(F.first("findings").alias("findings"))
    joined = addressed.drop("place").join(found, "blob", "left")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def redacted(text: str, findings: list[dict], mark: str = "[REDACTED]") -> str:
    """``text`` with every finding replaced by ``mark``; overlapping findings are replaced together."""
    out, at = [], 0
    for item in sorted(findings, key=lambda f: (f["start"], -f["end"])):
        if item["start"] >= at:
            out += [text[at : item["start"]], mark]
        at = max(at, item["end"])
    return "".join([*out, text[at:]])


def redact(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace the findings of each document's content (blob, findings) in its text; null texts stay null."""

    @F.pandas_udf("string")
    def apply(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if f is None or t is None else redacted(t, list(f)) for t, f in zip(texts, found, strict=True)], dtype=object)

    hits = stage(findings.where(F.size("findings") > 0).groupBy("blob").agg(F.first("findings").alias("findings")), "secret-hits")
    blob, found = unused_name(documents, "blob"), unused_name(documents, "findings")
    rows = documents.withColumn(blob, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    hits = hits.select(F.col("blob").alias(blob), F.col("findings").alias(found))
    return join_keys(rows, hits, [blob], "left").withColumn("text", apply("text", found)).select(documents.columns)
