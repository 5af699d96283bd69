"""Exact de-duplication of texts, with every merge comparing whole texts.

Copies are first combined inside each input partition, then among partitions
that share a salt, and last across salts. One text that fills a third of the
corpus therefore reaches the last merge as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALTS = 16


def normalised_text(text: str = "text"):
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Columns: doc_id, keep_id (smallest doc_id of the group), group_size (rows),
    kept, text_sha256. Null and empty texts are equal. A doc_id that occurs in
    several rows keeps each of them in the result, and they count as rows of
    the group; a null doc_id is kept only where a group has no other.
    """
    texts = docs.select("doc_id", normalised_text().alias("content")) \
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = (
        salted.groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", "digest", F.xxhash64("content").alias("check"))
    return rows.join(winners, ["digest", "check"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of docs, all columns, whose text no row with a smaller doc_id has.

    Of rows with one doc_id and equal texts, one stays.
    """
    dropped = duplicate_groups(docs, salts).where(~F.col("kept")) \
        .select(F.col("doc_id").alias("id"), "text_sha256").distinct()
    kept = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["id"])
                     & (F.sha2(normalised_text(), 256) == dropped["text_sha256"]), "left_anti")
    # Only ids that repeat can still hold one text twice, so only their rows move.
    repeated = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("id")
    same = kept["doc_id"].eqNullSafe(repeated["id"])
    again = kept.join(repeated, same, "left_semi")
    digest = F.sha2(normalised_text(), 256)
    again = again.select(F.struct(*[again[c] for c in docs.columns]).alias("row"),
                         "doc_id", digest.alias("digest")) \
        .dropDuplicates(["doc_id", "digest"]).select("row.*")
    return kept.join(repeated, same, "left_anti").unionByName(again)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
), groups AS (
    SELECT content, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY content
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts JOIN groups USING (content)
"""
