"""Record-level transforms shared by the batch producer, backfill and stream ingest.

* :func:`unwrap_fields` - use the ``fields`` object when a record has one.
* :func:`add_drop_reason` and :func:`cleaned_json` - the producer's cleaner: drop empty records and
  records without a text area, with a non-text hour or with a bad price;
  strip and upper-case the area and put ``T`` into the hour; keep every other
  key as it is.
* :func:`project_by_topic` - the consumer's mapping of a record to the
  columns of the fact table, by topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.jsonv import (
    BOOLEAN, MISSING, NUMBER, STRING, as_map, canonical_text, evaluate_once, field, fk, number_of, parse, text_of,
    with_fields,
)
from spotgrid.functions.text import clean_area
from spotgrid.functions.time import parse_hour_text
from spotgrid.schemas import PRICE_TOPIC, PRODUCTION_TOPIC

# Reasons a record is dropped by the cleaner, in the order the rules apply.
DROP_EMPTY, DROP_AREA, DROP_HOUR, DROP_PRICE = "empty", "area", "hour", "price"


def unwrap_fields(element: Column) -> Column:
    """The value of key ``fields`` when ``element`` is an object holding it, else ``element``."""
    # SQL NULL unless element is an object with that key; a JSON null inside stays (and is dropped later)
    return F.coalesce(field(element, "fields"), element)


def is_nonempty_object(record: Column) -> Column:
    m = as_map(record)
    return m.isNotNull() & (F.size(m) > 0)


CLEAN_KEYS = ["PriceArea", "HourUTC", "SpotPriceEUR"]
FACT_KEYS = ["HourUTC", "PriceArea", "ProductionType", "Production_MWh", "CO2PerkWh", "SpotPriceEUR"]


def add_drop_reason(df: DataFrame, record: str, name: str = "dropped_by") -> DataFrame:
    """Add the first cleaning rule the record in column ``record`` fails, or NULL when it is kept.

    * empty - null, ``{}`` or not an object;
    * area  - ``PriceArea`` missing, null, empty, false, zero or not text;
    * hour  - ``HourUTC`` present but not text;
    * price - ``SpotPriceEUR`` present and null, not a number, boolean or
      numeric text, or below zero (zero and NaN pass).

    Also adds the :func:`with_fields` columns of the cleaned keys.
    """
    df = with_fields(df, record, CLEAN_KEYS)
    df = df.withColumn("_area_text", text_of("PriceArea")).withColumn(
        "_price_value", number_of("SpotPriceEUR", allow_bool=True))
    hour_kind, price_kind = fk("HourUTC"), fk("SpotPriceEUR")
    price_value, area_text = F.col("_price_value"), F.col("_area_text")
    bad_price = (price_kind != MISSING) & (
        ~price_kind.isin(NUMBER, STRING, BOOLEAN) | price_value.isNull() | (price_value < 0)
    )
    # A record that is not a non-empty object has no text area, so the
    # costlier shape test only runs for records that already fail on the area.
    reason = (
        F.when(area_text.isNull() | (area_text == ""),
               F.when(~is_nonempty_object(F.col(record)), F.lit(DROP_EMPTY)).otherwise(F.lit(DROP_AREA)))
        .when((hour_kind != MISSING) & (hour_kind != STRING), F.lit(DROP_HOUR))
        .when(bad_price, F.lit(DROP_PRICE))
    )
    return evaluate_once(df.withColumn(name, reason))


def cleaned_json(record: Column) -> Column:
    """The record as JSON with ``PriceArea`` stripped and upper-cased and spaces in ``HourUTC`` made ``T``.

    Only meaningful for records the cleaner keeps; every other key is unchanged.
    """
    def rewrite(key: Column, value: Column) -> Column:
        text = F.try_variant_get(value, "$", "string")
        return (
            F.when(key == "PriceArea", clean_area(text).cast("variant"))
            .when(key == "HourUTC", F.replace(text, F.lit(" "), F.lit("T")).cast("variant"))
            .otherwise(value)
        )

    return F.to_json(F.transform_values(as_map(record), rewrite))


def project_by_topic(topic: Column, prefix: str = "_") -> dict[str, Column]:
    """Fact-table columns of a record by topic, as {name: column}, from ``with_fields(df, ..., FACT_KEYS)``.

    Production topic fills production_type (text only), production_mwh and
    co2_per_kwh; price topic fills spot_price_eur; the other feed's columns
    stay null even when their keys exist.  Numbers are JSON numbers or numeric
    text (nan and inf included).  The area is the text as given and the
    timestamp is ``HourUTC`` read as UTC with ``T`` or a space.
    """
    is_prod = topic == PRODUCTION_TOPIC
    is_price = topic == PRICE_TOPIC
    cols = {
        "timestamp": parse_hour_text(text_of("HourUTC", prefix)),
        "price_area": text_of("PriceArea", prefix),
        "production_type": F.when(is_prod, text_of("ProductionType", prefix)),
        "production_mwh": F.when(is_prod, number_of("Production_MWh", prefix=prefix)),
        "co2_per_kwh": F.when(is_prod, number_of("CO2PerkWh", prefix=prefix)),
        "spot_price_eur": F.when(is_price, number_of("SpotPriceEUR", prefix=prefix)),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def union_feeds(*feeds: DataFrame, source_col: str = "source") -> DataFrame:
    """Stack differently shaped feeds into one fact-shaped frame (UNION ALL by name).

    Columns a feed lacks are null-padded; each feed must already carry its
    ``source`` tag, so rows stay traceable to the topic they came from.
    """
    if not feeds:
        raise ValueError("union_feeds needs at least one feed")
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed, allowMissingColumns=True)
    if source_col not in out.columns:
        raise ValueError(f"feeds must carry a {source_col!r} column")
    return out


def compact_facts(facts: DataFrame) -> DataFrame:
    """One row per stored record, with ``n_copies``, the number of fact rows that held it.

    Rows hold the same record if their source is equal and their payloads are
    equal as JSON values; a payload that is not valid JSON equals only the same
    text.  A copy with a time is kept before one without, then the one stored
    first.  Copies meet under a digest of the record, and only the best copy of
    each task is sent on, so a record stored very often costs one row a task.
    """
    record = F.coalesce(canonical_text(parse(F.col("payload"))), F.col("payload"))
    best = F.struct(F.col("timestamp").isNull().alias("untimed"), "ingested_at", "event_id", F.struct(*facts.columns).alias("row"))
    kept = facts.select("source", F.sha2(record, 256).alias("record"), best.alias("best")).groupBy("source", "record").agg(
        F.min("best").alias("best"), F.count("*").alias("n_copies"))
    return kept.select("best.row.*", "n_copies")


def reprocess_facts(facts: DataFrame) -> DataFrame:
    """Fact rows with their typed columns derived anew from the stored payload.

    The payload is unwrapped and cleaned as the producer does and mapped by
    topic.  ``outcome`` is ``repaired`` where that changes a column and
    ``unchanged`` where it doesn't; rows whose payload is no valid JSON object,
    or which the cleaner drops, are ``left`` as stored.
    """
    rows = facts.select(*facts.columns, unwrap_fields(parse(F.col("payload"))).alias("_r"))
    rows = add_drop_reason(rows, "_r", "_dropped_by").select(*facts.columns, "_r", "_dropped_by")
    new = project_by_topic(F.col("source")) | {"price_area": clean_area(text_of("PriceArea"))}
    rows = with_fields(rows, "_r", FACT_KEYS).select(
        *facts.columns, F.col("_dropped_by").isNull().alias("_kept"), *(c.alias(f"_new_{name}") for name, c in new.items()))
    same = F.lit(True)
    for name in new:
        same = same & F.col(f"_new_{name}").eqNullSafe(F.col(name))
    outcome = F.when(~F.col("_kept"), "left").when(same, "unchanged").otherwise("repaired")
    return evaluate_once(rows).select(
        *(F.when(F.col("_kept"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in facts.columns),
        outcome.alias("outcome"))
