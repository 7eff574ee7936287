"""The fact table in a relational database, through Spark's JDBC data source.

Reads are split into parallel range queries on the event time, so a large
table is not pulled through one connection; writes are batched per task.
A JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_fact_table(
    spark: SparkSession, url: str, table: str, lower: dt.datetime, upper: dt.datetime,
    partitions: int = 64, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with ``partitions`` range queries over ``timestamp`` between ``lower`` and ``upper``.

    Rows outside the bounds are still read (by the first and last query); the
    bounds only decide how the range is split.
    """
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", "timestamp").option("lowerBound", lower.isoformat(sep=" "))
        .option("upperBound", upper.isoformat(sep=" ")).option("numPartitions", partitions)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_fact_rows(rows: DataFrame, url: str, table: str, batch_size: int = 10_000,
                     properties: dict[str, str] | None = None) -> None:
    """Append fact rows to ``table``, one batched insert stream per task (at-least-once)."""
    writer = (rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
