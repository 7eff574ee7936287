"""Saved API responses: one row per element of the body's ``records`` array.

Each saved response is parsed once into a VARIANT; the ``records`` array is
exploded with its positions.  A response whose body does not parse, is not an
object or has no ``records`` array yields no rows.  Copies of a response
(equal ``response_id``) are dropped first; the de-duplication runs as a
partial aggregation, so many copies of one response collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.jsonv import parse


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (copies are identical rows).

    Keyed on the id alone: bodies reach hundreds of KB and would make poor
    hash-aggregation keys.
    """
    return responses.select("response_id", "dataset", "body").dropDuplicates(["response_id"])


def response_records(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """(response_id, dataset, position, element) with ``element`` a VARIANT.

    With ``keep_empty`` a response without records still gives one row whose
    position and element are null, which lets callers count such responses in
    the same pass.
    """
    parsed = distinct_responses(responses).select(
        "response_id", "dataset",
        F.try_variant_get(parse(F.col("body")), "$.records", "array<variant>").alias("_records"),
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return parsed.select(
        "response_id", "dataset", explode("_records").alias("position", "element")
    ).withColumn("position", F.col("position").cast("int"))


def api_envelope_scan(responses: DataFrame) -> DataFrame:
    """One row per raw record: (response_id, dataset, position, record JSON text), no cleaning."""
    return response_records(responses).select(
        "response_id", "dataset", "position", F.to_json("element").alias("record")
    )
