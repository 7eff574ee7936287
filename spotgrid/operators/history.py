"""Daily figures as they were known at the end of each ingest day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.time import utc_date

KEY = ["date", "area", "known_on"]
SUMS = ["n_prices", "price_sum", "n_production", "production_sum"]
FIGURE_VERSIONS = "date date, area string, known_on date, n_prices long, price_sum double, n_production long, production_sum double"


def figure_versions(facts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Sums of each date and area over everything ingested up to each day that brought rows for it.

    ``earlier`` holds versions of days before those of ``facts``; the newest of
    each date and area is carried on.  Rows without a time or an area, or with
    neither a finite price nor a finite production, take no part.
    """
    def finite(name: str) -> Column:
        return F.when(F.abs(F.col(name)) < float("inf"), F.col(name))

    rows = facts.where(F.col("timestamp").isNotNull() & F.col("price_area").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("date"), F.col("price_area").alias("area"),
        utc_date(F.col("ingested_at")).alias("known_on"), finite("spot_price_eur").alias("price"), finite("production_mwh").alias("mwh"))
    added = rows.where("price is not null or mwh is not null").groupBy(*KEY).agg(
        F.count("price").alias("n_prices"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"),
        F.count("mwh").alias("n_production"), F.coalesce(F.sum("mwh"), F.lit(0.0)).alias("production_sum"),
    ).withColumn("new", F.lit(True))
    if earlier is not None:
        newest = earlier.groupBy("date", "area").agg(F.max(F.struct("known_on", *SUMS)).alias("v")).select("date", "area", "v.*")
        added = added.unionByName(newest.withColumn("new", F.lit(False)))
    so_far = Window.partitionBy("date", "area").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(*KEY, *(F.sum(c).over(so_far).alias(c) for c in SUMS), "new").where("new").drop("new")


def daily_figure_history(versions: DataFrame) -> DataFrame:
    """Count and mean of prices, count and total of production for every version."""
    return versions.select(
        *KEY, "n_prices", F.try_divide("price_sum", "n_prices").alias("avg_price"),
        "n_production", F.when(F.col("n_production") > 0, F.col("production_sum")).alias("total_production"))


DAILY_FIGURE_HISTORY_SQL = """
WITH added AS (
    SELECT CAST(timestamp AS DATE) AS date, price_area AS area, CAST(ingested_at AS DATE) AS known_on,
           COUNT(*) FILTER (isfinite(spot_price_eur)) AS n_prices,
           SUM(spot_price_eur) FILTER (isfinite(spot_price_eur)) AS price_sum,
           COUNT(*) FILTER (isfinite(production_mwh)) AS n_production,
           SUM(production_mwh) FILTER (isfinite(production_mwh)) AS production_sum
    FROM market_records
    WHERE timestamp IS NOT NULL AND price_area IS NOT NULL AND (isfinite(spot_price_eur) OR isfinite(production_mwh))
    GROUP BY ALL)
SELECT date, area, known_on, CAST(SUM(n_prices) OVER so_far AS BIGINT) AS n_prices,
       SUM(price_sum) OVER so_far / NULLIF(SUM(n_prices) OVER so_far, 0) AS avg_price,
       CAST(SUM(n_production) OVER so_far AS BIGINT) AS n_production, SUM(production_sum) OVER so_far AS total_production
FROM added
WINDOW so_far AS (PARTITION BY date, area ORDER BY known_on)"""
