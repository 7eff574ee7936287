"""Message validation, content ids, profiling and the price upsert."""

import datetime as dt
import json
import math

import pytest

from spotgrid.operators import messages as MS
from spotgrid.schemas import TOPIC_MESSAGES


def _msgs(spark, rows):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(t, 0, i, base, v) for i, (t, v) in enumerate(rows)], TOPIC_MESSAGES)


PRICE = {"PriceArea": "DK1", "SpotPriceDKK": 100.0, "HourUTC": "2022-05-01T00:00:00",
         "HourDK": "2022-05-01T02:00:00", "SpotPriceEUR": 13.4}


def _with(**kw):
    d = dict(PRICE)
    for k, v in kw.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


VALIDATION_CASES = [
    ("x", _with(), "Unknown topic: x"),
    ("elspot_topic", "{}", "Missing field: PriceArea"),
    ("elspot_topic", _with(SpotPriceDKK=KeyError, HourUTC=KeyError), "Missing field: SpotPriceDKK"),
    ("elspot_topic", _with(SpotPriceDKK="abc", HourUTC=[]), "Missing field: HourUTC"),
    ("elspot_topic", _with(SpotPriceDKK="abc"), "SpotPriceDKK is not a number"),
    ("elspot_topic", _with(SpotPriceDKK={}), "SpotPriceDKK is not a number"),
    ("elspot_topic", _with(SpotPriceDKK=-5000), None),
    ("elspot_topic", _with(SpotPriceDKK=0), None),
    ("elspot_topic", _with(SpotPriceDKK=50000), None),
    ("elspot_topic", _with(SpotPriceDKK="nan"), None),
    ("elspot_topic", _with(SpotPriceDKK="12.5"), None),
    ("elspot_topic", _with(SpotPriceDKK=" 12.5 "), None),
    ("elspot_topic", _with(SpotPriceDKK=True), None),
    ("elspot_topic", _with(SpotPriceDKK=60000), "SpotPriceDKK out of range: 60000.0"),
    ("elspot_topic", _with(SpotPriceDKK="1e20"), "SpotPriceDKK out of range: 100000000000000000000.0"),
    ("elspot_topic", _with(SpotPriceDKK=0, PriceArea=""), "Missing field: PriceArea"),
    ("elspot_topic", _with(SpotPriceDKK=0, PriceArea=0), None),
    ("declaration_topic", json.dumps({"PriceArea": "DK1", "HourUTC": "x", "Production_MWh": -1}), None),
    ("elspot_topic", "{bad", "Invalid JSON"),
    ("elspot_topic", "NaN", "Invalid JSON"),
    ("elspot_topic", '{"a": 1, "a": 2}', "Invalid JSON"),
    ("elspot_topic", "[1]", "Invalid JSON"),
    ("elspot_topic", None, "Invalid JSON"),
]


def test_validation_cases(spark):
    df = _msgs(spark, [(t, v) for t, v, _ in VALIDATION_CASES])
    got = {r.offset: r for r in MS.validate_messages(df).collect()}
    for i, (topic, value, reason) in enumerate(VALIDATION_CASES):
        assert got[i].reason == reason, (topic, value)
        assert (got[i].stable_id is None) == (reason is not None)


def test_hash_vectors(spark):
    df = _msgs(spark, [
        ("elspot_topic", json.dumps({"PriceArea": "DK1", "HourUTC": "2022-05-01T00:00:00",
                                     "HourDK": "2022-05-01T02:00:00"})),
        ("declaration_topic", json.dumps({"PriceArea": "DK1", "HourUTC": "2022-05-01T00:00:00"})),
        ("elspot_topic", json.dumps({"PriceArea": 7, "HourUTC": 7.5, "HourDK": True})),
        ("elspot_topic", json.dumps({"fields": {"PriceArea": "DK1"}})),
    ])
    got = {r.offset: r.stable_id for r in MS.stable_ids(df).collect()}
    assert got[0] == "9522570d79608ca8e77270a25da8d32299a123a504e60e6f532f9525fb1683fc"
    assert got[1] == "537d05b076f373ba9012976cbffe62b14603b539abba0235e4bb390470e6e432"
    assert got[2] == "e6d0e371d45bfdffde61c4c4c216a37885b38caaa997128bdd685c0d41bffb7c"  # elspot_topic|7|7.5|True
    assert got[3] == "48c1f65c3a40b6a0a2b498af3297b5bab7668b3c5dfe2a00f129d3f7f8dce0bd"  # elspot_topic|None|None|None


def test_accepted_rows_store_dkk_as_number(spark):
    df = _msgs(spark, [("elspot_topic", _with(SpotPriceDKK=" 12.5 ")), ("elspot_topic", _with(SpotPriceDKK=True)),
                       ("declaration_topic", json.dumps({"PriceArea": "DK1", "HourUTC": "2022-05-01T00:00:00",
                                                         "ProductionType": "Wind", "Production_MWh": "7"}))])
    rows = {r.msg_offset: r for r in MS.validated_fact_rows(MS.validate_messages(df)).collect()}
    assert json.loads(rows[0].payload)["SpotPriceDKK"] == 12.5 and rows[0].spot_price_dkk == 12.5
    assert json.loads(rows[1].payload)["SpotPriceDKK"] == 1.0
    assert rows[2].production_mwh == 7.0 and rows[2].spot_price_dkk is None
    assert rows[0].event_id == "9522570d79608ca8e77270a25da8d32299a123a504e60e6f532f9525fb1683fc"


def test_range_message_has_all_digits(spark):
    df = _msgs(spark, [("elspot_topic", _with(SpotPriceDKK=x)) for x in (60000, 1e20, -7e3, 50000.5, float(2**60))])
    found = {r.offset: r.reason.split(": ")[1] for r in MS.validate_messages(df).collect()}
    assert found == {0: "60000.0", 1: "100000000000000000000.0", 2: "-7000.0", 3: "50000.5", 4: "1152921504606846980.0"}
