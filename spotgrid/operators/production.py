"""Production figures: settled volumes and the prices they earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.jsonv import evaluate_once, parse, text_of, with_fields
from spotgrid.functions.time import utc_month

FINAL, PRELIMINARY = "Final", "Preliminary"


def _finite(name: str) -> Column:
    return F.abs(F.col(name)) < float("inf")


def capture_price_by_type(facts: DataFrame) -> DataFrame:
    """Mean price that each production type earned per month and area, weighted by volume.

    ``capture_price`` weights an area's hourly prices by the type's positive
    production; ``avg_price`` is the plain mean of all its hourly prices of the
    month.  ``priced_mwh`` leaves out production in hours without a price.

    Facts are first reduced to one row per hour, area and type, then to one row
    per hour and area that lists its types, so prices meet volumes without a join.
    """
    produced = F.col("production_type").isNotNull() & (F.col("production_mwh") > 0) & _finite("production_mwh")
    rows = facts.where(F.col("timestamp").isNotNull() & F.col("price_area").isNotNull()).select(
        "timestamp", F.col("price_area").alias("area"), F.when(produced, F.col("production_type")).alias("production_type"),
        F.when(produced, F.col("production_mwh")).alias("mwh"), F.when(_finite("spot_price_eur"), F.col("spot_price_eur")).alias("price"))
    by_type = rows.where("mwh is not null or price is not null").groupBy("timestamp", "area", "production_type").agg(
        F.sum("mwh").alias("mwh"), F.sum("price").alias("total"), F.count("price").alias("n"))
    # The entry without a type stands for the hour itself and carries its price into the plain mean.
    hour = F.struct(F.lit(None).cast("string").alias("production_type"), F.lit(None).cast("double").alias("mwh"))
    volume = F.when(F.col("production_type").isNotNull(), F.struct("production_type", "mwh"))
    hours = by_type.groupBy("timestamp", "area").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("price"), F.collect_list(volume).alias("volumes"))
    entries = hours.where("price is not null").select(
        utc_month(F.col("timestamp")).alias("month"), "area", "price", F.inline(F.array_append("volumes", hour)))
    monthly = entries.groupBy("month", "area", "production_type").agg(
        F.sum("mwh").alias("priced_mwh"), F.sum(F.col("mwh") * F.col("price")).alias("value"),
        F.min("price").alias("low"), F.max("price").alias("high"), F.avg("price").alias("mean"))
    plain = F.max(F.when(F.col("production_type").isNull(), F.col("mean"))).over(Window.partitionBy("month", "area"))
    # Rounding may not carry a mean outside the range of its values.
    earned = F.greatest("low", F.least("high", F.col("value") / F.col("priced_mwh")))
    return monthly.select(
        "month", "area", "production_type", "priced_mwh", earned.alias("capture_price"), plain.alias("avg_price"),
    ).where("production_type is not null")


CAPTURE_PRICE_BY_TYPE_SQL = """
WITH prices AS (
    SELECT timestamp, price_area AS area, AVG(spot_price_eur) AS price
    FROM market_records
    WHERE isfinite(spot_price_eur) AND timestamp IS NOT NULL AND price_area IS NOT NULL
    GROUP BY ALL),
months AS (
    SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, area, AVG(price) AS avg_price
    FROM prices GROUP BY ALL),
earned AS (
    SELECT CAST(date_trunc('month', p.timestamp) AS DATE) AS month, area, production_type,
           SUM(production_mwh) AS priced_mwh, SUM(production_mwh * price) / SUM(production_mwh) AS capture_price
    FROM market_records m JOIN prices p ON m.timestamp = p.timestamp AND m.price_area = p.area
    WHERE isfinite(production_mwh) AND production_mwh > 0 AND production_type IS NOT NULL
    GROUP BY ALL)
SELECT month, area, production_type, priced_mwh, capture_price, avg_price
FROM earned JOIN months USING (month, area)"""


def production_settlement(facts: DataFrame) -> DataFrame:
    """One production figure per hour, area, type and allocation method.

    A final declaration replaces preliminary ones; among equals the one stored
    last counts.  ``preliminary_mwh`` keeps the newest preliminary figure beside
    it and ``n_rows`` counts the rows that were settled.  Version and method come
    from the payload and are null where it has no such text.
    """
    declared = F.col("timestamp").isNotNull() & F.col("price_area").isNotNull() & F.col("production_type").isNotNull()
    rows = facts.where(declared & _finite("production_mwh")).select(
        F.col("timestamp").alias("hour"), F.col("price_area").alias("area"), "production_type", "production_mwh",
        "event_id", "ingested_at", parse(F.col("payload")).alias("record"))
    rows = with_fields(rows, "record", ["Version", "FuelAllocationMethod"])
    rows = evaluate_once(rows.select(
        "hour", "area", "production_type", "production_mwh", "event_id", "ingested_at",
        text_of("Version").alias("version"), text_of("FuelAllocationMethod").alias("allocation_method")))
    age = ["ingested_at", "event_id", "production_mwh"]
    final = F.coalesce(F.col("version") == FINAL, F.lit(False)).alias("final")
    settled = rows.groupBy("hour", "area", "production_type", "allocation_method").agg(
        F.max(F.struct(final, *age, "version")).alias("kept"),
        F.max(F.when(F.col("version") == PRELIMINARY, F.struct(*age))).alias("preliminary"),
        F.count("*").alias("n_rows"))
    return settled.select(
        "hour", "area", "production_type", "allocation_method", "kept.production_mwh", "kept.version",
        F.col("preliminary.production_mwh").alias("preliminary_mwh"), "kept.event_id", "n_rows")
