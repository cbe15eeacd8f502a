"""Ready-made jobs: each applies one text operator to a whole stored table.

Every function takes (spark, tables_dir) and reads <tables_dir>/<table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    clusters,
    conversations,
    decontamination,
    fingerprints,
    html_text,
    language,
    licenses,
    near_duplicates,
    secrets,
    sentence_pieces,
    sharding,
    toxicity,
)
from tessera.llm import token_files as tokens
from tessera.sources.storage import new_work_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int):
    """The part of 0 .. parts - 1 that a document belongs to, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; learned from the labels of four fifths, the rest is held out."""
    documents = _read(spark, tables_dir, "documents")
    model = toxicity.learn(documents, _read(spark, tables_dir, "labels"), _fold(5) != 0)
    return toxicity.score_documents(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_read(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; learned from two thirds of the labelled ones, the rest is held out."""
    documents = _read(spark, tables_dir, "documents")
    model = language.learn(documents, _fold(3) != 1)
    return language.identify(documents, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "phrases")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    found = secrets.scan(_read(spark, tables_dir, "documents"), ["doc_id"], new_work_path(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    joined = lambda items: F.array_join(F.transform(items, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"].isin(*secrets.BASE_RULES))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.BASE_RULES),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(_read(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, written to packed files and read back from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_work_path(spark, "token-files")
    manifest = tokens.write(_read(spark, tables_dir, "documents"), path, folder, vocabulary=49_408, end_id=2)
    return tokens.read(manifest)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 24 of equal row counts; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group")
    )
    return sharding.assign(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again to see that the text comes back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = _read(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    decoded = sentence_pieces.decode(sentence_pieces.encode(documents, path, keep=("text_crc32",)), path)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.crc32("text") == F.col("text_crc32")).alias("round_trip"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.find_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group that is kept."""
    return near_duplicates.link(_read(spark, tables_dir, "documents")).drop("text_key")


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document; words are rare or common by all documents."""
    documents = _read(spark, tables_dir, "documents")
    found = licenses.scan(documents, licenses.learn(documents))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(x, lambda f: f["label"]) for x in lists)))), ",")
    word = F.transform("phrases", lambda f: f["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(word).alias("first_word"),
        F.array_max(word).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda f: f["score"])), F.lit(0.0))).alias("score"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every whole 64-component vector, after three rounds from 16 centroids."""
    vectors = clusters.integer_vectors(_read(spark, tables_dir, "embeddings"), "embedding", size=64, scale=64)
    return clusters.with_inertia(*clusters.cluster(vectors, count=16, rounds=3, seed="1"))
