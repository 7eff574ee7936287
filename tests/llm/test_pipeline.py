import os

import corpus_pipeline
from spotgrid.llm import packing
from tests.llm.rows import ODD_TEXTS, documents


def test_stages_connect_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf0001), name.replace(" ", "-"))
        assert kept.columns == docs.columns
        docs = kept
        counts.append(docs.count())
    assert counts[0] == counts[1] > counts[2] > counts[3] > counts[4] > 0.5 * counts[0]
    packed = packing.piece_digests(corpus_pipeline.pack_sequences(spark, docs, sf0001))
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_odd_rows_pass_every_stage(spark, sf0001):
    docs = documents(spark, [(t, None if i % 2 else "en") for i, t in enumerate(ODD_TEXTS)], start=10**6)
    docs = docs.withColumnRenamed("source", "component")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name.replace(" ", "-"))
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf0001).count() == 0
