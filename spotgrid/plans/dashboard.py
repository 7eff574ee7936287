"""One run that rebuilds every dashboard table from one snapshot of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import daily as D
from spotgrid.operators import latest as L
from spotgrid.session import run_dir
from spotgrid.sources.tables import read_market_records

TABLES = ("latest_prices", "latest_production", "recent_production_by_type", "daily_price_production",
          "total_production_by_area", "market_signal")


def dashboard_refresh_job(
    spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write the six dashboard tables under ``out_dir`` (a new folder) and return the market signal.

    ``<out_dir>-reports`` holds each table as CSV under its report headings.

    Each refresh writes a new folder; existing tables are never replaced, so
    readers of an earlier refresh are not disturbed.

    The fact table's file list is taken once, when it is opened, and every
    table derives from that one DataFrame, so all six reflect the same
    snapshot even if rows are appended meanwhile.  The daily table is written
    first and the area totals and the signal are read from it, so the fact
    table is scanned three times (two top-k scans and one aggregation) with
    pruned columns, never for the small derived tables.
    """
    out_dir = out_dir or run_dir(spark, "dashboard_refresh")
    facts = read_market_records(spark, tables_dir)
    latest_production = L.latest_production(facts)
    L.latest_prices(facts).write.mode("errorifexists").parquet(f"{out_dir}/latest_prices")
    latest_production.write.mode("errorifexists").parquet(f"{out_dir}/latest_production")
    recent = L.recent_production_by_type(spark.read.parquet(f"{out_dir}/latest_production"))
    recent.write.mode("errorifexists").parquet(f"{out_dir}/recent_production_by_type")
    D.daily_price_production(facts, as_of=as_of).write.mode("errorifexists").parquet(
        f"{out_dir}/daily_price_production")
    daily = spark.read.parquet(f"{out_dir}/daily_price_production")
    D.total_production_by_area(daily).write.mode("errorifexists").parquet(f"{out_dir}/total_production_by_area")
    D.market_signal(daily).write.mode("errorifexists").parquet(f"{out_dir}/market_signal")
    for name in TABLES:  # the same tables for people: small CSV files under the report headings
        labelled = D.report_labels(spark.read.parquet(f"{out_dir}/{name}"))
        labelled.coalesce(1).write.option("header", True).csv(f"{out_dir}-reports/{name}")
    return spark.read.parquet(f"{out_dir}/market_signal")
