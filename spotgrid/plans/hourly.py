"""Jobs around the declared hourly table (``hourly_facts``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.operators import daily as D
from spotgrid.operators import hourly as H
from spotgrid.session import run_dir
from spotgrid.sources.tables import read_hourly_facts, read_market_records


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:  # a folder that does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def _next_free_id(spark: SparkSession, table_dir: str) -> int:
    """First id no earlier load has used or reserved.

    The load ledger (``<table>/_loads``, ignored when the table is read) holds
    one small row per load.  Ids beyond what it names, from a load that used more
    than it reserved or from before the ledger existed, are looked up in the
    table, where Parquet statistics skip all others.
    """
    ledger = f"{table_dir}/_loads"
    start = int(spark.read.parquet(ledger).agg(F.max("next_id")).first()[0]) if _exists(spark, ledger) else 1
    if _exists(spark, table_dir):
        beyond = spark.read.parquet(table_dir).where(F.col("id") >= start).agg(F.max("id")).first()[0]
        start = start if beyond is None else int(beyond) + 1
    return start


def hourly_table_load_job(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Conform fact rows to the hourly table and append them; quarantine rows that break NOT NULL.

    Ids are ``monotonically_increasing_id()`` (unique per row, no shuffle, no
    dense numbering pass) shifted past every id used before.  The load first
    reserves its id range in the table's load ledger and only then writes the
    rows, so a failed load leaves a gap, never a reused id.  One load time is
    fixed on the driver for the whole load.  Loads into one table must not run
    concurrently.  Returns the rows of this load as written.
    """
    base = run_dir(spark, "hourly_table_load") if table_dir is None or quarantine_dir is None else None
    table_dir = table_dir or f"{base}/hourly"
    quarantine_dir = quarantine_dir or f"{base}/quarantine"
    rows, quarantine = H.conform_to_hourly(read_market_records(spark, tables_dir))
    start = _next_free_id(spark, table_dir)
    # monotonically_increasing_id() puts the partition index above bit 33
    stop = start + ((rows.rdd.getNumPartitions() + 1) << 33)
    load_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    spark.createDataFrame(
        [(load_time, start, stop)], "loaded_at timestamp, first_id long, next_id long"
    ).write.mode("append").parquet(f"{table_dir}/_loads")
    loaded = rows.select(
        (F.monotonically_increasing_id() + F.lit(start)).alias("id"),
        "hour", "price_area", "production_type", "production_mwh", "price_eur", "source_topic",
        F.lit(load_time).alias("created_at"),
    )
    loaded.write.mode("append").parquet(table_dir)
    quarantine.withColumn("quarantined_at", F.lit(load_time)).write.mode("append").parquet(quarantine_dir)
    return spark.read.parquet(table_dir).where(F.col("id") >= start)


def hourly_reload_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows loaded more than once for the same hour, area, type and topic."""
    return H.hourly_reload_duplicates(read_hourly_facts(spark, tables_dir))


def fact_hourly_reconciliation_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Daily figures of the fact table beside those of the hourly table, per (date, area)."""
    fact_daily = D.daily_price_production(read_market_records(spark, tables_dir), as_of=as_of, ordered=False)
    hourly_daily = D.daily_price_production(
        H.as_fact_columns(read_hourly_facts(spark, tables_dir)), as_of=as_of, ordered=False)
    return H.fact_hourly_reconciliation(fact_daily, hourly_daily)
