"""From raw documents to training sequences, in five stages.

Documents in no one language go, then toxic ones, then all but one of equal and of
similar texts; what is left is packed. Each stage is written as Parquet in the
cluster's shared folder and read again by the next, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm import exact_dedup, language, packing, shingle_join, toxicity
from tremorlake.llm.bpe import vocabulary_path
from tremorlake.session import new_run_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose whole text reads as one language."""
    return language.in_a_language(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic, judged by the labelled ones."""
    return toxicity.not_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word n-grams."""
    return shingle_join.one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens, one row per piece of a document."""
    return packing.pack_texts(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("similar_documents", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
