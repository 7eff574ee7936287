"""Market-analysis jobs over the fact table (``market_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotgrid.operators import daily as D
from spotgrid.sources.tables import read_hourly_facts, read_market_records


def _daily(spark: SparkSession, tables_dir: str, as_of, ordered: bool = False) -> DataFrame:
    return D.daily_price_production(read_market_records(spark, tables_dir), as_of=as_of, ordered=ordered)


def daily_production_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Total declared production per UTC day and area over the trailing two months."""
    return D.daily_production(read_market_records(spark, tables_dir), as_of=as_of)


def daily_avg_price_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Unweighted mean spot price per UTC day and area over the trailing two months."""
    return D.daily_avg_price(read_market_records(spark, tables_dir), as_of=as_of)


def daily_price_production_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """The daily price and production table, by date then area."""
    return _daily(spark, tables_dir, as_of, ordered=True)


def daily_by_ingest_time_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """The daily table built on arrival time (``ingested_at``) instead of event time."""
    return D.daily_price_production(
        read_market_records(spark, tables_dir), as_of=as_of, time_col="ingested_at", ordered=False
    )


def hourly_daily_price_production_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """The daily table built from the declared hourly table."""
    from spotgrid.operators.hourly import as_fact_columns

    hourly = as_fact_columns(read_hourly_facts(spark, tables_dir))
    return D.daily_price_production(hourly, as_of=as_of, ordered=False)


def total_production_by_area_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Production per area summed over days that also have prices."""
    return D.total_production_by_area(_daily(spark, tables_dir, as_of))


def global_baselines_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Global reference price and production of the daily table."""
    return D.global_baselines(_daily(spark, tables_dir, as_of))


def area_means_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Mean daily price and production per area."""
    return D.area_means(_daily(spark, tables_dir, as_of))


def area_vs_global_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Area means beside the global baselines."""
    return D.area_vs_global(_daily(spark, tables_dir, as_of))


def market_signal_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Favorable / Unfavorable / Neutral label per area."""
    return D.market_signal(_daily(spark, tables_dir, as_of))


def market_decision_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """BUY / AVOID / MONITOR per area."""
    return D.market_decision(market_signal_job(spark, tables_dir, as_of))


def distinct_areas_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Sorted distinct areas of the daily table."""
    return D.distinct_areas(_daily(spark, tables_dir, as_of))


def area_date_coverage_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Days of data per area, flagged limited or single."""
    return D.area_date_coverage(_daily(spark, tables_dir, as_of))


def date_period_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """First and last date of the daily table."""
    return D.date_period(_daily(spark, tables_dir, as_of))


def area_series_job(spark: SparkSession, tables_dir: str, as_of=D.DEFAULT_AS_OF, area: str = "DK1") -> DataFrame:
    """One area's daily price and production series."""
    return D.area_series(_daily(spark, tables_dir, as_of), area)


def monthly_market_signal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market signal per calendar month of the whole history."""
    return D.monthly_market_signal(read_market_records(spark, tables_dir))


def price_production_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area correlation of daily price and daily production."""
    return D.price_production_correlation(read_market_records(spark, tables_dir))


def signal_backtest_job(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Prices before and after every past decision of the market signal."""
    daily = D.daily_price_production(read_market_records(spark, tables_dir), months=None, ordered=False)
    return D.signal_backtest(daily, horizon_days)
