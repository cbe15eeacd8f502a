"""Word statistics over document texts (whole texts, every row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import words
from tessera.sources.storage import spread
from tessera.sources.tables import read_table


def word_count(documents: DataFrame) -> DataFrame:
    """Occurrences of each word (maximal non-whitespace run, case and punctuation kept) across all texts.

    Counting is a partial aggregation, so very common words are combined
    inside each task before the shuffle.
    """
    exploded = spread(documents.select("text")).select(F.explode(words("text")).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def vocabulary_stats(documents: DataFrame) -> DataFrame:
    """Per document: words, distinct lower-cased words, mean word length and the longest word.

    Everything is computed on the document's own word array with array
    functions, so no document is exploded and regrouped.
    """
    tokenized = spread(documents.select("doc_id", "text")).select("doc_id", words("text").alias("_w"))
    w = F.col("_w")
    longest = F.aggregate(
        w,
        F.lit(None).cast("string"),
        lambda acc, x: F.when(
            acc.isNull() | (F.length(x) > F.length(acc)) | ((F.length(x) == F.length(acc)) & (x < acc)), x
        ).otherwise(acc),
    )
    total_len = F.aggregate(w, F.lit(0).cast("bigint"), lambda acc, x: acc + F.length(x))
    n = F.array_size(w)
    return tokenized.select(
        "doc_id",
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.array_size(F.array_distinct(F.transform(w, lambda x: F.lower(x)))), F.lit(0)).cast("bigint").alias(
            "distinct_lower"
        ),
        F.when(n > 0, total_len / n).alias("mean_length"),
        longest.alias("longest_word"),
    )


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over every document."""
    return word_count(read_table(spark, tables_dir, "documents"))


def vocabulary_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document vocabulary figures."""
    return vocabulary_stats(read_table(spark, tables_dir, "documents"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

VOCABULARY_STATS_SQL = r"""
WITH w AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS ws FROM documents)
SELECT doc_id, CAST(len(ws) AS BIGINT) AS n_words,
       CAST(len(list_distinct(list_transform(ws, lambda x: lower(x)))) AS BIGINT) AS distinct_lower,
       CASE WHEN len(ws) > 0 THEN list_sum(list_transform(ws, lambda x: length(x))) / len(ws) END AS mean_length,
       CASE WHEN len(ws) > 0 THEN list_sort(list_transform(ws, lambda x: {'neg': -length(x), 'w': x}))[1].w END
         AS longest_word
FROM w
"""
