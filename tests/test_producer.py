"""The producer's cleaner, publishing, counts, sampling and backfill."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spotgrid.operators import producer as P
from spotgrid.operators.records import add_drop_reason, cleaned_json, unwrap_fields
from spotgrid.schemas import API_RESPONSES


def _records(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select(F.col("t"), F.try_parse_json("t").alias("v"))


CLEANER_CASES = [
    ('{}', "empty", None),
    ('{"fields":null}', "empty", None),
    ('{"PriceArea":"\\t dk2\\n","x":1}', None, {"PriceArea": "DK2", "x": 1}),
    ('{"HourUTC":"2022-05-01T00:00:00"}', "area", None),
    ('{"PriceArea":null}', "area", None),
    ('{"PriceArea":""}', "area", None),
    ('{"PriceArea":"  "}', None, {"PriceArea": ""}),
    ('{"PriceArea":7}', "area", None),
    ('{"PriceArea":false}', "area", None),
    ('{"PriceArea":"DK1","HourUTC":"2022-05-01 00:00:00"}', None,
     {"PriceArea": "DK1", "HourUTC": "2022-05-01T00:00:00"}),
    ('{"PriceArea":"DK1","HourUTC":"junk"}', None, {"PriceArea": "DK1", "HourUTC": "junk"}),
    ('{"PriceArea":"DK1","HourUTC":null}', "hour", None),
    ('{"PriceArea":"DK1","HourUTC":5}', "hour", None),
    ('{"PriceArea":"DK1","SpotPriceEUR":0}', None, {"PriceArea": "DK1", "SpotPriceEUR": 0}),
    ('{"PriceArea":"DK1","SpotPriceEUR":"12.5"}', None, {"PriceArea": "DK1", "SpotPriceEUR": "12.5"}),
    ('{"PriceArea":"DK1","SpotPriceEUR":"nan"}', None, {"PriceArea": "DK1", "SpotPriceEUR": "nan"}),
    ('{"PriceArea":"DK1","SpotPriceEUR":true}', None, {"PriceArea": "DK1", "SpotPriceEUR": True}),
    ('{"PriceArea":"DK1","SpotPriceEUR":-0.01}', "price", None),
    ('{"PriceArea":"DK1","SpotPriceEUR":null}', "price", None),
    ('{"PriceArea":"DK1","SpotPriceEUR":""}', "price", None),
    ('{"PriceArea":"DK1","SpotPriceEUR":"n/a"}', "price", None),
    ('{"PriceArea":"DK1","SpotPriceEUR":"1d"}', "price", None),
    ('{"PriceArea":"DK1","SpotPriceEUR":[1]}', "price", None),
    ('"text"', "empty", None),
]


def test_cleaner_cases(spark):
    df = _records(spark, [c[0] for c in CLEANER_CASES]).withColumn("r", unwrap_fields(F.col("v")))
    got = add_drop_reason(df, "r", "reason").select("t", "reason", cleaned_json(F.col("r")).alias("c")).collect()
    for (text, reason, cleaned), row in zip(CLEANER_CASES, got):
        assert row.t == text
        assert row.reason == reason, text
        if cleaned is not None:
            assert json.loads(row.c) == cleaned, text


def test_fields_wrapper_is_unwrapped(spark):
    df = _records(spark, ['{"fields":{"PriceArea":"dk1"}}']).withColumn("r", unwrap_fields(F.col("v")))
    row = add_drop_reason(df, "r", "reason").select("reason", cleaned_json(F.col("r")).alias("c")).first()
    assert row.reason is None and json.loads(row.c) == {"PriceArea": "DK1"}


def test_overlap_and_sample_on_built_responses(spark):
    # made-up responses for the test; record A appears in two responses, B twice in one
    a = {"HourUTC": "2024-01-01T05:00:00", "PriceArea": "DK1", "SpotPriceEUR": 10.5}
    b = {"HourUTC": "2024-01-01 04:00:00", "PriceArea": "DK2", "SpotPriceEUR": 7}
    c = {"HourUTC": "2024-01-02T00:00:00", "PriceArea": None, "SpotPriceEUR": 1}
    body = lambda recs: json.dumps({"records": recs})
    rows = [
        (1, "Elspotprices", dt.datetime(2024, 1, 3), 200, body([a, b, b])),
        (2, "Elspotprices", dt.datetime(2024, 1, 3), 200, body([{"fields": a}, c])),
        (2, "Elspotprices", dt.datetime(2024, 1, 3), 200, body([{"fields": a}, c])),
        (3, "Elspotprices", dt.datetime(2024, 1, 3), 500, '{"error": "x"}'),
        (4, "Elspotprices", dt.datetime(2024, 1, 3), 200, body([a])[:-5]),
    ]
    responses = spark.createDataFrame(rows, API_RESPONSES)
    over = {json.loads(r.record)["PriceArea"]: (r.n_responses, r.n_occurrences)
            for r in P.overlapping_response_records(responses).collect()}
    assert over == {"DK1": (2, 2)}
    spelled = [(i, "Elspotprices", dt.datetime(2024, 1, 3), 200, '{"records": [{"PriceArea": "DK1", "SpotPriceEUR": %s}]}' % n)
               for i, n in enumerate(["1e2", "100", "100.0"])]
    same = P.overlapping_response_records(spark.createDataFrame(spelled, API_RESPONSES)).collect()
    assert [(r.n_responses, r.n_occurrences) for r in same] == [(3, 3)]
    sample = P.api_range_sample(responses, "Elspotprices", "2024-01-01T00:00:00", "2024-01-03T00:00:00", 10)
    got = [(r.hour_utc, r.price_area) for r in sample.collect()]
    assert got == [
        (dt.datetime(2024, 1, 2, 0, 0), None),
        (dt.datetime(2024, 1, 1, 5, 0), "DK1"),
        (dt.datetime(2024, 1, 1, 4, 0), "DK2"),
    ]
    counts = {r.topic: tuple(r)[1:] for r in P.ingest_counts(responses).collect()}
    assert counts == {"elspot_topic": (4, 2, 5, 4, 1)}


def test_union_feeds_pads_missing_columns(spark):
    from spotgrid.operators.records import union_feeds
    prices = spark.createDataFrame([("elspot_topic", "DK1", 10.0)], "source string, price_area string, spot_price_eur double")
    prod = spark.createDataFrame([("declaration_topic", "DK1", "Wind", 5.0)],
                                 "source string, price_area string, production_type string, production_mwh double")
    rows = sorted(map(tuple, union_feeds(prices, prod).select(
        "source", "price_area", "spot_price_eur", "production_type", "production_mwh").collect()))
    assert rows == [("declaration_topic", "DK1", None, "Wind", 5.0), ("elspot_topic", "DK1", 10.0, None, None)]
