"""Topic messages: decoding, validation, content ids and delivery profiling.

A message is identified by (topic, partition, offset); a redelivered message
appears again as an identical row.  :func:`distinct_messages` drops the
copies with a partial aggregation, so even a message delivered millions of
times collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.ids import HASHED_KEYS, message_event_id, stable_event_id
from spotgrid.functions.jsonv import (
    ARRAY, BOOLEAN, MISSING, NULL, NUMBER, STRING, as_map, as_number, canonical_text, evaluate_once, fk, fx,
    is_object_text, number_of, parse, text_of, value_kind, with_fields,
)
from spotgrid.functions.numbers import decimal_text
from spotgrid.functions.text import clean_area, strip_space
from spotgrid.functions.time import hours_between, parse_hour_text
from spotgrid.operators.records import FACT_KEYS, add_drop_reason, cleaned_json, project_by_topic, unwrap_fields
from spotgrid.schemas import PRICE_TOPIC, PRODUCTION_TOPIC

MESSAGE_KEY = ["topic", "partition", "offset"]
TOPICS = (PRICE_TOPIC, PRODUCTION_TOPIC)

# Validation: required keys per topic, in the order they are checked, and the
# accepted range of the DKK price.
REQUIRED_KEYS = {
    PRICE_TOPIC: ["PriceArea", "SpotPriceDKK", "HourUTC"],
    PRODUCTION_TOPIC: ["PriceArea", "HourUTC"],
}
DKK_MIN, DKK_MAX = -5000.0, 50000.0
INVALID_JSON = "Invalid JSON"

# Reasons the stream ingest rejects a message.
REJECT_NULL, REJECT_INVALID, REJECT_NOT_OBJECT = "null value", "invalid JSON", "not an object"
REJECT_NO_KEY = "Missing message key"


def has_key() -> Column:
    """Whether a message can be told from others; only such messages can be copies."""
    return F.col("partition").isNotNull() & F.col("offset").isNotNull()


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are identical rows, so a plain ``distinct`` removes
    them: it runs as a hash aggregation with map-side de-duplication, cheaper
    than keeping the first row per key.
    """
    return msgs.distinct()


def decode(msgs: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed value) and ``is_object`` (valid JSON object)."""
    parsed = evaluate_once(msgs.withColumn("v", parse(F.col("value"))))
    return parsed.withColumn("is_object", is_object_text(F.col("value"), F.col("v")))


# ----------------------------------------------------------------- ingest

STORED, REJECTED = "stored", "rejected"


def ingest_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages of the two topics as fact rows, with a ``status`` of stored or rejected.

    No unwrapping and no cleaning: the payload is stored as received.  The
    event id derives from the message key, so a replayed batch writes the
    same ids.  Rejects keep their value as payload and have a ``reason``.
    """
    reason = (
        F.when(~has_key(), F.lit(REJECT_NO_KEY))
        .when(F.col("value").isNull(), F.lit(REJECT_NULL))
        .when(F.col("v").isNull(), F.lit(REJECT_INVALID))
        .when(~F.col("is_object"), F.lit(REJECT_NOT_OBJECT))
    )
    stored = F.col("reason").isNull()
    facts = project_by_topic(F.col("topic")) | {
        "event_id": message_event_id(F.col("topic"), F.col("partition"), F.col("offset"))}
    rows = with_fields(decoded.withColumn("reason", reason), "v", FACT_KEYS).select(
        F.col("topic").alias("source"), F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        *(F.when(stored, column).alias(name) for name, column in facts.items()),
        F.col("value").alias("payload"), "broker_ts", "reason",
        F.when(stored, F.lit(STORED)).otherwise(F.lit(REJECTED)).alias("status"),
    )
    return evaluate_once(rows)


def ingest_messages(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch form of the stream ingest: distinct messages of the two topics to (rows, rejects)."""
    on_topics = msgs.where(F.col("topic").isin(*TOPICS))
    ingested = ingest_rows(decode(distinct_messages(on_topics)))
    rejects = ingested.where(F.col("status") == REJECTED).select(
        F.col("source").alias("topic"), F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"),
        "broker_ts", F.col("payload").alias("value"), "reason")
    return ingested.where(F.col("status") == STORED).select(*FACT_COLUMNS, "broker_ts"), rejects


FACT_COLUMNS = [
    "source", "msg_partition", "msg_offset", "event_id", "timestamp", "price_area", "production_type",
    "production_mwh", "co2_per_kwh", "spot_price_eur", "payload",
]


def ingest_counts_by_topic(msgs: DataFrame) -> DataFrame:
    """Per topic: table rows, distinct messages, stored, rejected and ignored messages."""
    per_key = msgs.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("_copies"), F.first("value").alias("value"))
    dec = decode(per_key)
    on_topics = F.col("topic").isin(*TOPICS)
    return dec.groupBy("topic").agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_messages"),
        F.count_if(on_topics & F.col("is_object")).alias("n_stored"),
        F.count_if(on_topics & ~F.col("is_object")).alias("n_rejected"),
        F.count_if(~on_topics).alias("n_ignored"),
    )


# ------------------------------------------------------------- validation

_CHECKED_KEYS = ["PriceArea", "SpotPriceDKK", "HourUTC", "HourDK"]


def _missing(k: str) -> Column:
    x, kind = F.col(f"_x_{k}"), F.col(f"_k_{k}")
    empty_text = (kind == STRING) & (F.try_variant_get(x, "$", "string") == "")
    empty_list = (kind == ARRAY) & (F.array_size(F.try_variant_get(x, "$", "array<variant>")) == 0)
    return kind.isin(MISSING, NULL) | empty_text | empty_list


def _first_missing(keys: list[str]) -> Column:
    out = None
    for key in keys:
        cond = _missing(key)
        out = F.when(cond, F.lit(f"Missing field: {key}")) if out is None else out.when(
            cond, F.lit(f"Missing field: {key}"))
    return out


def validation_reason(topic: Column, is_object: Column) -> Column:
    """First failed rule of a message, or NULL when it is valid.

    Invalid JSON, then unknown topic, then the first missing required key
    (missing, null, '' or []), then for prices a DKK value that is not a
    number (JSON number, boolean, or numeric text) or lies outside
    [-5000, 50000]; NaN passes.  Production values are not checked.  Reads
    the field columns added by ``with_fields(df, "v", _CHECKED_KEYS)``,
    ``_dkk`` and ``_missing``.
    """
    dkk = F.col("_dkk")
    is_price = topic == PRICE_TOPIC
    out_of_range = ~F.isnan(dkk) & ((dkk < DKK_MIN) | (dkk > DKK_MAX))
    missing = F.col("_missing")
    return (
        F.when(~is_object, F.lit(INVALID_JSON))
        .when(~topic.isin(*TOPICS), F.concat(F.lit("Unknown topic: "), topic))
        .when(missing.isNotNull(), missing)
        .when(is_price & dkk.isNull(), F.lit("SpotPriceDKK is not a number"))
        .when(is_price & out_of_range,
              F.concat(F.lit("SpotPriceDKK out of range: "), decimal_text(dkk)))
    )


def _missing_key(topic: Column) -> Column:
    """'Missing field: K' for the first missing required key of the message's topic."""
    return F.when(topic == PRICE_TOPIC, _first_missing(REQUIRED_KEYS[PRICE_TOPIC])).when(
        topic == PRODUCTION_TOPIC, _first_missing(REQUIRED_KEYS[PRODUCTION_TOPIC]))


def dkk_number(x: Column, kind: Column | None = None) -> Column:
    """DKK price as ``float()`` reads it: numbers, booleans and numeric text."""
    kind = value_kind(x) if kind is None else kind
    return F.when(kind.isin(NUMBER, STRING, BOOLEAN), as_number(x, allow_bool=True, kind=kind))


def validate_messages(msgs: DataFrame) -> DataFrame:
    """Every distinct message with its content id (accepted) or first failure reason (rejected).

    Keeps ``v`` (the parsed value) for writers of the accepted rows.
    """
    return check_messages(distinct_messages(msgs))


def check_messages(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate messages that are distinct already, with the columns ``keep`` as they are."""
    dec = with_fields(decode(msgs), "v", _CHECKED_KEYS)
    dec = dec.withColumn("_dkk", dkk_number(F.col("_x_SpotPriceDKK"), F.col("_k_SpotPriceDKK")))
    dec = dec.withColumn("_missing", _missing_key(F.col("topic")))
    dec = dec.withColumn("reason", validation_reason(F.col("topic"), F.col("is_object")))
    hashed = [f"_{part}_{k}" for k in HASHED_KEYS for part in ("x", "t")]
    out = evaluate_once(dec.select(*MESSAGE_KEY, "broker_ts", "value", *keep, "v", "is_object", "reason", *hashed))
    # the id is derived after the evaluation point, so reports that do not
    # need it (reason summaries) prune it away
    sid = F.when(F.col("reason").isNull(), stable_event_id(F.col("topic"), F.col("value"), prefix="_"))
    return out.select(*MESSAGE_KEY, "broker_ts", "value", *keep, "v", "is_object", "reason", sid.alias("stable_id"))


def repair_messages(rejects: DataFrame) -> DataFrame:
    """Rejected messages after cleaning, validated again.

    ``rejects`` are distinct messages with the ``first_reason`` they were
    rejected for.  A value that is a JSON object is unwrapped and cleaned as
    records are before they are published; ``value`` is the cleaned record, null
    where there is none, and ``reason`` then stays the first one.
    """
    objects = decode(rejects).withColumn("_r", F.when(F.col("is_object"), unwrap_fields(F.col("v"))))
    cleaned = add_drop_reason(objects.select(*rejects.columns, "_r"), "_r")
    repaired = cleaned.withColumn("value", F.when(F.col("dropped_by").isNull(), cleaned_json(F.col("_r"))))
    checked = check_messages(evaluate_once(repaired.select(*rejects.columns)), keep=("first_reason",))
    return checked.withColumn(
        "reason", F.when(F.col("value").isNull(), F.col("first_reason")).otherwise(F.col("reason")))


def validated_rows(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every validated message as one output row with a ``status`` of accepted or rejected.

    Accepted messages become fact rows under their content id, with
    SpotPriceDKK stored as a number in the payload and in ``spot_price_dkk``;
    rejected ones keep their value as payload and carry their reason.  One
    projection covers both, so the messages are read and parsed once.
    """
    acc = F.col("reason").isNull()
    rows = with_fields(validated, "v", FACT_KEYS + ["SpotPriceDKK"])
    proj = project_by_topic(F.col("topic"))
    dkk = dkk_number(fx("SpotPriceDKK"), fk("SpotPriceDKK"))
    is_price = F.col("topic") == PRICE_TOPIC

    def rewrite(key: Column, value: Column) -> Column:
        return F.when((key == "SpotPriceDKK") & is_price, dkk.cast("variant")).otherwise(value)

    def when_accepted(name: str) -> Column:
        return F.when(acc, proj[name]).alias(name)

    return rows.select(
        F.when(acc, F.col("stable_id")).alias("event_id"),
        F.col("topic").alias("source"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        when_accepted("timestamp"), when_accepted("price_area"), when_accepted("production_type"),
        when_accepted("production_mwh"), when_accepted("co2_per_kwh"), when_accepted("spot_price_eur"),
        F.when(acc & is_price, dkk).alias("spot_price_dkk"),
        F.when(acc, F.to_json(F.transform_values(as_map(F.col("v")), rewrite))).otherwise(F.col("value"))
        .alias("payload"),
        "broker_ts",
        *keep,
        "reason",
        F.when(acc, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def validated_fact_rows(validated: DataFrame) -> DataFrame:
    """Accepted messages as fact rows under their content id, SpotPriceDKK stored as a number."""
    return validated_rows(validated).where(F.col("status") == "accepted").drop("broker_ts", "reason", "status")


def reject_reasons_summary(validated: DataFrame) -> DataFrame:
    """Rejects per (topic, reason class); topic and value details are folded into the class."""
    r = F.col("reason")
    cls = (
        F.when(r.startswith("Unknown topic: "), F.lit("Unknown topic"))
        .when(r.startswith("SpotPriceDKK out of range: "), F.lit("SpotPriceDKK out of range"))
        .otherwise(r)
    )
    return validated.where(r.isNotNull()).groupBy("topic", cls.alias("reason_class")).agg(
        F.count("*").alias("n_messages")
    )


def stable_ids(msgs: DataFrame) -> DataFrame:
    """Content id of every distinct message that is a valid JSON object, on any topic."""
    dec = decode(distinct_messages(msgs)).where(F.col("is_object"))
    dec = with_fields(dec, "v", HASHED_KEYS)
    return dec.select(*MESSAGE_KEY, stable_event_id(F.col("topic"), F.col("value"), prefix="_").alias("stable_id"))


def stable_id_collisions(validated: DataFrame) -> DataFrame:
    """Content ids shared by several accepted messages, with the number of distinct payloads."""
    acc = validated.where(F.col("reason").isNull())
    return (
        acc.groupBy("stable_id")
        .agg(F.first("topic").alias("topic"), F.count("*").alias("n_messages"),
             F.count_distinct(canonical_text(F.col("v"))).alias("n_payloads"))
        .where(F.col("n_messages") >= 2)
    )


# --------------------------------------------------------------- profiling

def payload_key_inventory(msgs: DataFrame) -> DataFrame:
    """Per topic and top-level key: messages having it, and how often it is null, text or a number."""
    dec = decode(distinct_messages(msgs)).where(F.col("is_object"))
    kv = dec.select("topic", F.explode(as_map(F.col("v"))).alias("key", "x"))
    kind = value_kind(F.col("x"))
    return kv.groupBy("topic", "key").agg(
        F.count("*").alias("n_present"),
        F.count_if(kind == NULL).alias("n_null"),
        F.count_if(kind == STRING).alias("n_text"),
        F.count_if(kind == NUMBER).alias("n_number"),
    )


def area_spelling_variants(msgs: DataFrame) -> DataFrame:
    """Every raw PriceArea text of the two topics with its cleaned code and message count."""
    dec = decode(distinct_messages(msgs.where(F.col("topic").isin(*TOPICS)))).where(F.col("is_object"))
    dec = with_fields(dec, "v", ["PriceArea"])
    return (
        evaluate_once(dec.select(text_of("PriceArea").alias("raw_area"))).where(F.col("raw_area").isNotNull())
        .groupBy("raw_area").agg(F.count("*").alias("n_messages"))
        .select("raw_area", clean_area(F.col("raw_area")).alias("clean_area"), "n_messages")
    )


def production_type_spelling_variants(msgs: DataFrame) -> DataFrame:
    """Every raw ProductionType text of the production topic with its case-folded form and message count.

    Types are stored as given, so ``wind`` and ``Wind`` form separate groups
    in every production report; this lists the spellings that would merge.
    """
    dec = decode(distinct_messages(msgs.where(F.col("topic") == PRODUCTION_TOPIC))).where(F.col("is_object"))
    dec = with_fields(dec, "v", ["ProductionType"])
    return (
        evaluate_once(dec.select(text_of("ProductionType").alias("raw_type"))).where(F.col("raw_type").isNotNull())
        .groupBy("raw_type").agg(F.count("*").alias("n_messages"))
        .select("raw_type", F.lower(strip_space(F.col("raw_type"))).alias("folded_type"), "n_messages")
    )


def duplicate_deliveries(msgs: DataFrame) -> DataFrame:
    """Message keys seen in two or more rows, with the number of copies."""
    return msgs.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def republished_payloads(msgs: DataFrame) -> DataFrame:
    """Identical values published to one topic at two or more message positions."""
    d = distinct_messages(msgs).where(F.col("value").isNotNull())
    return (
        d.groupBy("topic", "value")
        .agg(F.count("*").alias("n_messages"), F.min("broker_ts").alias("first_broker_ts"),
             F.max("broker_ts").alias("last_broker_ts"))
        .where(F.col("n_messages") >= 2)
    )


def late_arrivals(msgs: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per (topic, cleaned area): messages, messages later than ``lateness_hours``, and the largest lateness.

    Lateness is broker time minus the event hour in fractional hours; day-ahead
    prices arrive early and have negative lateness.
    """
    dec = decode(distinct_messages(msgs.where(F.col("topic").isin(*TOPICS)))).where(F.col("is_object"))
    dec = with_fields(dec, "v", ["HourUTC", "PriceArea"])
    hour = parse_hour_text(text_of("HourUTC"))
    rows = dec.select(
        "topic",
        clean_area(text_of("PriceArea")).alias("area"),
        hours_between(F.col("broker_ts"), hour).alias("lateness"),
    )
    rows = evaluate_once(rows).where(F.col("lateness").isNotNull())
    return rows.groupBy("topic", "area").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("lateness") > lateness_hours).alias("n_late"),
        F.max("lateness").alias("max_lateness_hours"),
    )


# ------------------------------------------------------------------ upsert

def price_hour_versions(msgs: DataFrame) -> DataFrame:
    """Price messages reduced to one winning version per (area, hour) with a version count.

    The winner has the latest broker time, then the highest partition, then
    offset; taking the maximum of a struct keeps the reduction associative,
    so it runs as a partial aggregation.
    """
    dec = decode(distinct_messages(msgs.where(F.col("topic") == PRICE_TOPIC))).where(F.col("is_object"))
    dec = with_fields(dec, "v", ["PriceArea", "HourUTC", "SpotPriceEUR", "SpotPriceDKK"])
    area_text = text_of("PriceArea")
    rows = dec.select(
        clean_area(area_text).alias("area"),
        parse_hour_text(text_of("HourUTC")).alias("hour"),
        F.struct(
            F.col("broker_ts"), F.col("partition"), F.col("offset"),
            number_of("SpotPriceEUR").alias("spot_price_eur"),
            number_of("SpotPriceDKK").alias("spot_price_dkk"),
        ).alias("win"),
        area_text.alias("_area_text"),
    )
    kept = F.col("_area_text").isNotNull() & (strip_space(F.col("_area_text")) != "") & F.col("hour").isNotNull()
    rows = evaluate_once(rows).where(kept).drop("_area_text")
    return rows.groupBy("area", "hour").agg(F.max("win").alias("win"), F.count("*").alias("versions"))


def merge_price_hours(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """MERGE price versions into a table keyed by (area, hour): update the key's winner or insert it.

    Both inputs are (area, hour, win, versions); the result has the same
    shape, so merges chain.  Merging the input in any split and order gives
    the same table, if each message is in one of the updates only.
    """
    both = updates if current is None else current.unionByName(updates)
    return both.groupBy("area", "hour").agg(F.max("win").alias("win"), F.sum("versions").alias("versions"))


def price_hour_table(merged: DataFrame) -> DataFrame:
    """Display form of the merged table."""
    return merged.select(
        "area", "hour", F.col("win.spot_price_eur").alias("spot_price_eur"),
        F.col("win.spot_price_dkk").alias("spot_price_dkk"), F.col("versions").cast("long").alias("versions"),
        F.col("win.broker_ts").alias("last_broker_ts"),
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS copies FROM topic_messages
GROUP BY topic, "partition", "offset" HAVING COUNT(*) >= 2"""

REPUBLISHED_PAYLOADS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", broker_ts, value FROM topic_messages
           WHERE value IS NOT NULL)
SELECT topic, value, COUNT(*) AS n_messages, MIN(broker_ts) AS first_broker_ts,
       MAX(broker_ts) AS last_broker_ts
FROM d GROUP BY topic, value HAVING COUNT(*) >= 2"""
