"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables)`` and works on all documents that the
stage before it kept.  ``run`` stores every stage's result in the shared
checkpoint folder and hands the stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm import decontaminate, language, neardup, packing, quality, tokens
from spotgrid.llm.tables import bound_batches, read, small_side, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(small_side(ids), "doc_id", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any language; fill in a missing ``lang``."""
    bound_batches(spark)
    pieces = language.read_pieces(language.default_vocabulary())
    model = language.fit(docs, pieces, lambda df: stored(df, "language-words"))
    found = stored(language.predict(docs, model), "languages")
    missing = docs.where("lang is null").select("doc_id").distinct()
    filled = found.join(missing, "doc_id", "left_semi").where(F.col("lang_pred") != language.UNKNOWN).groupBy("doc_id").agg(
        F.first("lang_pred").alias("lang_pred"))
    kept = _without(docs, found.where(F.col("lang_pred") == language.UNKNOWN))
    joined = kept.alias("doc").join(small_side(filled).alias("found"), "doc_id", "left")
    return joined.select(*(
        F.coalesce("doc.lang", "found.lang_pred").alias("lang") if name == "lang" else F.col(f"doc.`{name}`")
        for name in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    bound_batches(spark)
    trusted = read(spark, tables, "labels").where("quality = 1")
    return _without(docs, quality.judge(docs, trusted, lambda df: stored(df, "quality")).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    found = neardup.near_duplicates(docs, lambda df: stored(df, "near-duplicates"))
    return _without(docs, found.where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    bound_batches(spark)
    benchmark = read(spark, tables, "benchmark")
    return _without(docs, decontaminate.contaminated(docs, benchmark, lambda df: stored(df, "decontamination")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all remaining documents with their place in training sequences."""
    bound_batches(spark)
    return packing.pack(docs, tokens.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
