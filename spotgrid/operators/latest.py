"""Newest observations and per-area top-k.

Global top-k (:func:`latest_prices`) sorts and limits in one
``TakeOrderedAndProject``: every task keeps its own best k rows and only those
reach the final merge.  Per-area top-k (:func:`top_price_hours`) filters on a
ranking window; Spark inserts a partial group limit before the shuffle, so a
hot area sends at most k rows per map task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.time import utc_date

LATEST_PRICE_ROWS = 20
LATEST_PRODUCTION_ROWS = 50


def _newest_first(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("timestamp").desc_nulls_last(), F.col("event_id").asc()).limit(n)


def latest_prices(facts: DataFrame, n: int = LATEST_PRICE_ROWS) -> DataFrame:
    """The n newest price rows (spot_price_eur not null, NaN included) as (date, area, spot_price, source).

    Newest timestamp first, ties by event_id; rows without a timestamp come last.
    """
    rows = _newest_first(facts.where(F.col("spot_price_eur").isNotNull()), n)
    return rows.select(
        utc_date(F.col("timestamp")).alias("date"),
        F.col("price_area").alias("area"),
        F.col("spot_price_eur").alias("spot_price"),
        "source",
    )


def latest_production(facts: DataFrame, n: int = LATEST_PRODUCTION_ROWS) -> DataFrame:
    """The n newest production rows as (date, area, production_type, production_mwh, source)."""
    rows = _newest_first(facts.where(F.col("production_mwh").isNotNull()), n)
    return rows.select(
        utc_date(F.col("timestamp")).alias("date"),
        F.col("price_area").alias("area"),
        "production_type",
        "production_mwh",
        "source",
    )


def recent_production_by_type(latest: DataFrame) -> DataFrame:
    """Sum the newest production rows by (date, area, production_type).

    Rows with a null key are dropped after the limit, so they still use up
    places; NaN volumes are skipped and a group of only NaN sums to 0.
    """
    keys = ["date", "area", "production_type"]
    return (
        latest.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(F.nanvl("production_mwh", F.lit(None).cast("double"))), F.lit(0.0))
            .alias("production_mwh")
        )
    )


def top_price_hours(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k highest price observations per area, ranked 1..k without gaps.

    Ties are broken by newer timestamp (nulls last), then event_id; a record
    stored twice takes two ranks.
    """
    price = F.col("spot_price_eur")
    rows = facts.where(price.isNotNull() & ~F.isnan(price) & F.col("price_area").isNotNull())
    w = Window.partitionBy("price_area").orderBy(
        price.desc(), F.col("timestamp").desc_nulls_last(), F.col("event_id").asc()
    )
    return (
        rows.select("price_area", "timestamp", "spot_price_eur", "event_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("price_area").alias("area"),
            F.col("rank").cast("int").alias("rank"),
            "timestamp",
            "spot_price_eur",
            "event_id",
        )
    )


LATEST_PRICES_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, price_area AS area,
       spot_price_eur AS spot_price, source
FROM market_records WHERE spot_price_eur IS NOT NULL
ORDER BY "timestamp" DESC NULLS LAST, event_id ASC LIMIT 20"""

LATEST_PRODUCTION_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, price_area AS area,
       production_type, production_mwh, source
FROM market_records WHERE production_mwh IS NOT NULL
ORDER BY "timestamp" DESC NULLS LAST, event_id ASC LIMIT 50"""

RECENT_PRODUCTION_BY_TYPE_SQL = f"""
WITH t AS ({LATEST_PRODUCTION_SQL})
SELECT date, area, production_type,
       COALESCE(SUM(CASE WHEN isnan(production_mwh) THEN NULL ELSE production_mwh END), 0.0)
       AS production_mwh
FROM t WHERE date IS NOT NULL AND area IS NOT NULL AND production_type IS NOT NULL
GROUP BY 1, 2, 3"""

TOP_PRICE_HOURS_SQL = """
SELECT area, rank, "timestamp", spot_price_eur, event_id FROM (
  SELECT price_area AS area, "timestamp", spot_price_eur, event_id,
         CAST(row_number() OVER (PARTITION BY price_area ORDER BY spot_price_eur DESC,
              "timestamp" DESC NULLS LAST, event_id ASC) AS INTEGER) AS rank
  FROM market_records
  WHERE spot_price_eur IS NOT NULL AND NOT isnan(spot_price_eur) AND price_area IS NOT NULL
) WHERE rank <= 10"""
