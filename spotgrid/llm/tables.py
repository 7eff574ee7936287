"""Reading, storing and sizing tables between steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.session import run_dir

#: Most rows of a few columns sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Most bytes of rows that go to a Python worker at once.
BATCH_BYTES = "8m"
#: Rows that the Parquet reader decodes at once.
BATCH_ROWS = 128


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Let the session read rows and send them to Python in small batches, so that long texts don't fill the executors' memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write to a new folder in the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a narrow table for broadcasting if a count shows that it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def release_memory() -> None:
    """Give memory that this process has freed back to the system; allocators keep it otherwise."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # GNU C library only
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a Python worker release its memory at the end of each task.

    Workers outlive their tasks, and what they keep is missing to the executor's later steps.
    """

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return run
