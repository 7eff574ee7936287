"""Jobs over the text tables: each applies one operator to its whole table.

``tables`` is the folder with ``documents.parquet`` and the other tables.
Jobs return ids with sizes, places and checksums rather than the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm import (
    centroids, decontaminate, exact_dedup, fill_middle, html_text, language, neardup, packing, quality, sharding,
    token_files, tokens, topk,
)
from spotgrid.llm.tables import read, stored
from spotgrid.session import run_dir

SHARDS = 40
#: Components of a vector in ``embeddings``.
DIMENSIONS = 64


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in 40 shards of near-equal bytes."""
    docs = read(spark, tables, "documents")
    keys = stored(sharding.document_keys(docs), "shard-keys")
    return sharding.shard(docs, keys, SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good."""
    trusted = read(spark, tables, "labels").where("quality = 1")
    return quality.judge(read(spark, tables, "documents"), trusted, lambda df: stored(df, "quality"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 80 % similarity."""
    docs = read(spark, tables, "documents")
    return neardup.near_duplicates(docs, lambda df: stored(df, "near-duplicates"), width=4)


def held_out() -> Column:
    """Documents that language fits never read: one in four, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, from a fit on those that aren't held out."""
    docs = read(spark, tables, "documents")
    pieces = language.read_pieces(language.default_vocabulary())
    model = language.fit(docs.where(~held_out()), pieces, lambda df: stored(df, "language-words"))
    return language.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read(spark, tables, "embeddings").select("vec_id", topk.whole_components("embedding").alias("values"))
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(read(spark, tables, "pages"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.contaminated(
        read(spark, tables, "documents"), read(spark, tables, "benchmark"), lambda df: stored(df, "decontamination"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens."""
    docs = read(spark, tables, "documents")
    return packing.piece_digests(packing.pack(docs, tokens.default_tokenizer()))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and sum up each document."""
    path = f"{run_dir(spark, 'token-files')}/blocks"
    token_files.write_token_files(read(spark, tables, "documents"), path, tokens.default_tokenizer())
    return token_files.read_token_files(spark.read.parquet(path)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fill_in_middle_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Form and checksums of every document rearranged for filling in its middle."""
    arranged = fill_middle.fill_in_middle(read(spark, tables, "documents"))
    return arranged.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(read(spark, tables, "documents"), lambda df: stored(df, "exact-duplicates"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every vector after ten rounds of k-means with eight centroids."""
    vectors = read(spark, tables, "embeddings").select("vec_id", topk.whole_components("embedding").alias("values"))
    return centroids.cluster_digests(
        *centroids.cluster_vectors(vectors, lambda df: stored(df, "vector-clusters"), DIMENSIONS))
