"""The declared hourly table: conformance, reload duplicates, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def as_fact_columns(hourly: DataFrame) -> DataFrame:
    """View hourly rows under the fact table's column names (hour -> timestamp, price_eur -> spot_price_eur)."""
    return hourly.select(
        F.col("hour").alias("timestamp"),
        "price_area",
        "production_type",
        "production_mwh",
        F.col("price_eur").alias("spot_price_eur"),
        F.col("source_topic").alias("source"),
    )


def conform_to_hourly(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fact rows into rows that satisfy the hourly table's NOT NULL columns and rejects.

    Returns ``(rows, quarantine)``.  Rows carry the hourly columns except ``id``
    and ``created_at``, which the load adds; values are copied unchanged.
    """
    ok = F.col("timestamp").isNotNull() & F.col("price_area").isNotNull() & F.col("source").isNotNull()
    rows = facts.where(ok).select(
        F.col("timestamp").alias("hour"),
        "price_area",
        "production_type",
        "production_mwh",
        F.col("spot_price_eur").alias("price_eur"),
        F.col("source").alias("source_topic"),
    )
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("null hour"))
        .when(F.col("price_area").isNull(), F.lit("null price_area"))
        .otherwise(F.lit("null source_topic"))
    )
    quarantine = facts.where(~ok | ok.isNull()).withColumn("reason", reason)
    return rows, quarantine


def hourly_reload_duplicates(hourly: DataFrame) -> DataFrame:
    """Groups of (hour, area, type, topic) loaded more than once.

    Null equals null in the grouping; ``n_versions`` counts distinct
    (production_mwh, price_eur) pairs with null = null and NaN = NaN.
    """
    keys = ["hour", "price_area", "production_type", "source_topic"]
    return (
        hourly.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("production_mwh", "price_eur")).alias("n_versions"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("n_rows") >= 2)
    )


def fact_hourly_reconciliation(fact_daily: DataFrame, hourly_daily: DataFrame) -> DataFrame:
    """Per (date, area) present in either daily table: presence flags and both sides' figures."""
    f = fact_daily.select(
        "date", "area", F.lit(True).alias("in_fact"),
        F.col("total_production").alias("fact_total_production"), F.col("avg_price").alias("fact_avg_price"),
    )
    h = hourly_daily.select(
        "date", "area", F.lit(True).alias("in_hourly"),
        F.col("total_production").alias("hourly_total_production"), F.col("avg_price").alias("hourly_avg_price"),
    )
    return f.join(h, ["date", "area"], "full_outer").select(
        "date",
        "area",
        F.coalesce("in_fact", F.lit(False)).alias("in_fact"),
        F.coalesce("in_hourly", F.lit(False)).alias("in_hourly"),
        "fact_total_production",
        "fact_avg_price",
        "hourly_total_production",
        "hourly_avg_price",
    )


HOURLY_RELOAD_DUPLICATES_SQL = """
SELECT hour, price_area, production_type, source_topic, COUNT(*) AS n_rows,
       COUNT(DISTINCT (COALESCE(CAST(production_mwh AS VARCHAR), '<null>') || '|' ||
                       COALESCE(CAST(price_eur AS VARCHAR), '<null>'))) AS n_versions,
       MIN(id) AS min_id, MAX(id) AS max_id
FROM hourly_facts
GROUP BY hour, price_area, production_type, source_topic
HAVING COUNT(*) >= 2"""

__all__ = [
    "as_fact_columns", "conform_to_hourly", "hourly_reload_duplicates", "fact_hourly_reconciliation",
    "HOURLY_RELOAD_DUPLICATES_SQL",
]
