"""The producer side: clean saved API records, publish them, count, sample, backfill.

All functions take the raw ``api_responses`` table; records are parsed once
and stay VARIANT until they are written out as JSON text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.ids import random_event_id
from spotgrid.functions.jsonv import canonical_text, evaluate_once, text_of, with_fields
from spotgrid.functions.text import clean_area
from spotgrid.functions.time import parse_hour_text, utc_date
from spotgrid.operators.records import (
    FACT_KEYS, add_drop_reason, cleaned_json, is_nonempty_object, project_by_topic, unwrap_fields,
)
from spotgrid.schemas import TOPIC_OF_DATASET
from spotgrid.sources.api import response_records


def topic_of(dataset_col):
    """Topic a dataset is published to (NULL for an unknown dataset)."""
    out = None
    for dataset, topic in TOPIC_OF_DATASET.items():
        cond = dataset_col == dataset
        out = F.when(cond, F.lit(topic)) if out is None else out.when(cond, F.lit(topic))
    return out


def _cleaned(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    rec = response_records(responses, keep_empty=keep_empty)
    rec = rec.withColumn("_r", unwrap_fields(F.col("element")))
    return add_drop_reason(rec, "_r")


def clean_records(responses: DataFrame) -> DataFrame:
    """Each raw record's fate: (response_id, position, kept, dropped_by, cleaned JSON or null)."""
    rec = _cleaned(responses)
    kept = F.col("dropped_by").isNull()
    return rec.select(
        "response_id", "position", kept.alias("kept"), "dropped_by",
        F.when(kept, cleaned_json(F.col("_r"))).alias("cleaned"),
    )


def publish_rows(responses: DataFrame) -> DataFrame:
    """Kept records as messages: (response_id, position, topic, value JSON)."""
    rec = _cleaned(responses).where(F.col("dropped_by").isNull())
    return rec.select(
        "response_id", "position", topic_of(F.col("dataset")).alias("topic"),
        cleaned_json(F.col("_r")).alias("value"),
    ).where(F.col("topic").isNotNull())


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Per topic: responses, responses without records, records fetched, sent and skipped.

    One pass: responses without records keep one row with a null position, so
    responses are counted as rows with position 0 or null, without a distinct.
    """
    rec = _cleaned(responses, keep_empty=True)
    has_record = F.col("position").isNotNull()
    g = rec.groupBy(topic_of(F.col("dataset")).alias("topic")).agg(
        F.count_if(~has_record | (F.col("position") == 0)).alias("responses"),
        F.count_if(~has_record).alias("responses_without_records"),
        F.count_if(has_record).alias("fetched"),
        F.count_if(has_record & F.col("dropped_by").isNull()).alias("sent"),
    )
    return g.where(F.col("topic").isNotNull()).select(
        "topic", "responses", "responses_without_records", "fetched", "sent",
        (F.col("fetched") - F.col("sent")).alias("skipped"),
    )


def overlapping_response_records(responses: DataFrame) -> DataFrame:
    """Records (compared as JSON values) that occur in two or more distinct responses."""
    rec = response_records(responses).withColumn("_r", unwrap_fields(F.col("element")))
    rec = rec.where(is_nonempty_object(F.col("_r")))
    return (
        rec.groupBy("dataset", canonical_text(F.col("_r")).alias("record"))
        .agg(F.count_distinct("response_id").alias("n_responses"), F.count("*").alias("n_occurrences"))
        .where(F.col("n_responses") >= 2)
    )


def _utc(t: dt.datetime | str) -> dt.datetime:
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def api_range_sample(
    responses: DataFrame,
    dataset: str,
    start: dt.datetime | str,
    end: dt.datetime | str,
    n: int = 10,
) -> DataFrame:
    """At most n distinct records of ``dataset`` with ``start <= HourUTC < end`` (UTC), newest first.

    Ties are ordered by the area text (nulls last), then by the record's
    canonical JSON text.
    """
    start_ts, end_ts = F.lit(_utc(start)), F.lit(_utc(end))
    rec = response_records(responses.where(F.col("dataset") == dataset))
    rec = with_fields(rec.select(unwrap_fields(F.col("element")).alias("_r")), "_r", ["HourUTC", "PriceArea"])
    rec = rec.select(
        parse_hour_text(text_of("HourUTC")).alias("hour_utc"),
        text_of("PriceArea").alias("price_area"),
        canonical_text(F.col("_r")).alias("record"),
    )
    rec = evaluate_once(rec).where((F.col("hour_utc") >= start_ts) & (F.col("hour_utc") < end_ts)).distinct()
    return rec.orderBy(
        F.col("hour_utc").desc(), F.col("price_area").asc_nulls_last(), F.col("record").asc()
    ).limit(n)


def backfill_rows(responses: DataFrame) -> DataFrame:
    """Kept records projected to fact rows, keyed by (response_id, position), with a fresh event_id.

    The area is the cleaned code and the time is the cleaned ``HourUTC``; the
    payload is the cleaned record.
    """
    rec = _cleaned(responses).where(F.col("dropped_by").isNull())
    rec = rec.select(
        "response_id", "position", topic_of(F.col("dataset")).alias("source"), "_r"
    ).where(F.col("source").isNotNull())
    rec = with_fields(rec, "_r", FACT_KEYS)
    projected = project_by_topic(F.col("source"))
    hour = F.replace(text_of("HourUTC"), F.lit(" "), F.lit("T"))
    return rec.select(
        "response_id", "position", random_event_id().alias("event_id"),
        parse_hour_text(hour).alias("timestamp"),
        "source",
        clean_area(text_of("PriceArea")).alias("price_area"),
        projected["production_type"], projected["production_mwh"], projected["co2_per_kwh"],
        projected["spot_price_eur"],
        cleaned_json(F.col("_r")).alias("payload"),
    )


def with_event_date(facts: DataFrame) -> DataFrame:
    """Add the UTC event date used to partition the stored fact table."""
    return facts.withColumn("date", utc_date(F.col("timestamp")))


__all__ = [
    "clean_records", "publish_rows", "ingest_counts", "overlapping_response_records",
    "api_range_sample", "backfill_rows", "with_event_date", "topic_of",
]
