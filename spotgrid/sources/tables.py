"""Readers of the project's tables, with fixed schemas (no inference).

Each reader takes the folder that holds the tables (``<name>.parquet`` inside
it) or, with ``path=``, the exact location of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotgrid import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, schema, tables_dir: str | None, name: str, path: str | None) -> DataFrame:
    location = path or table_path(tables_dir, name)
    return spark.read.schema(schema).parquet(location)


def read_api_responses(spark: SparkSession, tables_dir: str | None = None, path: str | None = None) -> DataFrame:
    return _read(spark, schemas.API_RESPONSES, tables_dir, "api_responses", path)


def read_api_requests(spark: SparkSession, tables_dir: str | None = None, path: str | None = None) -> DataFrame:
    return _read(spark, schemas.API_REQUESTS, tables_dir, "api_requests", path)


def read_topic_messages(spark: SparkSession, tables_dir: str | None = None, path: str | None = None) -> DataFrame:
    return _read(spark, schemas.TOPIC_MESSAGES, tables_dir, "topic_messages", path)


def read_market_records(spark: SparkSession, tables_dir: str | None = None, path: str | None = None) -> DataFrame:
    return _read(spark, schemas.MARKET_RECORDS, tables_dir, "market_records", path)


def read_hourly_facts(spark: SparkSession, tables_dir: str | None = None, path: str | None = None) -> DataFrame:
    return _read(spark, schemas.HOURLY_FACTS, tables_dir, "hourly_facts", path)
