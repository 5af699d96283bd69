"""Folds by document id and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo parts; null ids are in fold 0."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(parts))


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most per_class rows of each class, spread evenly by hashed doc_id.

    Each class keeps the smallest hash of every one of per_class hash ranges.
    Only hashes are shuffled, and their number does not grow with the rows.
    Rows that repeat a doc_id and class are taken or left together.
    """
    hashed = rows.where(F.col(label).isNotNull()).withColumn("pick", F.xxhash64("doc_id"))
    picks = (hashed.groupBy(label, F.pmod("pick", F.lit(per_class)).alias("range"))
             .agg(F.min("pick").alias("pick")).select(label, "pick"))
    return hashed.join(F.broadcast(picks), [label, "pick"]).drop("pick")


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str,
                       content: str = "text") -> DataFrame:
    """Documents outside fold 2 of 4 with one of their labels; a repeated label row counts once."""
    own = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    return docs.select("doc_id", content).where(fold(4) != 2).join(own, "doc_id")
