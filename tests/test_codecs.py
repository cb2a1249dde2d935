"""Decoding of position payloads and day-first time text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linkflow.functions import parse_any_json, parse_bound, parse_day_first
from linkflow.functions.codecs import encode_position
from linkflow.operators.messages import classify, decode_messages
from linkflow.schemas import MESSAGE

# Payloads made up for the test: every kind of damage the decoder must survive.
CASES = [
    ('{"name":17,"link":"A","speed":30,"x":1}', {"name": "17", "link": "A", "speed": 30.0}, False, True),
    ('{"name":"a","link":"A","speed":"fast"}', {"name": "a", "link": "A"}, True, True),
    ('{"name":"a","link":"A","speed":"12.5"}', {"name": "a", "link": "A"}, True, True),
    ('{"name":"a","speed":null}', {"name": "a"}, False, True),
    ('{"name":"a","speed":NaN}', {"name": "a", "speed": "nan"}, False, False),
    ('{"name":"a","speed":0.1}', {"name": "a", "speed": 0.10000000149011612}, False, True),
    ('{"Name":"a","link":"A"}', {"link": "A"}, False, True),
    ("{}", {}, False, True),
    ('[{"name":"a"}]', {}, True, True),
    ('{"name":"a","link":', {}, True, False),
    ("not json", {}, True, False),
    ("", {}, False, False),
    (None, {}, False, False),
    ('{"name":true,"link":{"a":1},"speed":[1]}', {}, True, True),
    ('{"name":"  e9e8 ","link":" e9e8"}', {"name": "  e9e8 ", "link": " e9e8"}, False, True),
    ('  {"name":"a"}\n', {"name": "a"}, False, True),
    ('{"name":"a"} trailing', {}, True, False),
    ("null", {}, True, True),
    ('"a"', {}, True, True),
]
FIELDS = ["name", "origin", "destination", "time", "link", "position", "spacing", "speed"]


def _records(spark, payloads):
    rows = [
        (None, None if p is None else p.encode(), "vehicle_positions", 0, i, None, 0) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_decode_cases(spark):
    decoded = decode_messages(_records(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    assert len(decoded) == len(CASES)
    for row, (payload, fields, bad, _) in zip(decoded, CASES):
        for f in FIELDS:
            want = fields.get(f)
            got = row[f]
            if want == "nan":
                assert got is not None and math.isnan(got), payload
            elif isinstance(want, float):
                assert got == pytest.approx(want, rel=1e-12), payload
            else:
                assert got == want, (payload, f, got)
        assert row["bad"] is bad, payload


def test_quarantine_reasons(spark):
    # Made-up payloads, one per quarantine reason, plus one clean row.
    payloads = [
        "",
        "not json",
        '{"name":"a","time":"01/07/2024 00:00:00","link":"A","speed":"x"}',
        '{"name":"a","link":"A"}',
        '{"name":"a","time":"01/07/2024 00:00:00"}',
        '{"name":"a","time":"31/02/2024 00:00:00","link":"A"}',
        '{"name":"a","time":"1/7/2024 0:00:05","link":"e9e8"}',
    ]
    rows = classify(decode_messages(_records(spark, payloads))).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == ["empty", "malformed", "bad_type", "missing_time", "missing_link", "bad_time", None]
    assert rows[-1]["status"] == "clean" and rows[-1]["link"] == "e9e8"


@pytest.mark.parametrize(
    "text,ok",
    [
        ("01/01/2024 00:00:00", True),
        ("1/2/2024 3:04:05", True),
        ("31/02/2024 00:00:00", False),
        ("junk", False),
        ("01/07/24 00:00:00", False),
        (" 01/07/2024 00:00:00", False),
    ],
)
def test_parse_day_first(spark, text, ok):
    got = spark.range(1).select(parse_day_first(F.lit(text)).alias("t")).first()["t"]
    assert (got is not None) is ok
    if text == "1/2/2024 3:04:05":
        assert (got.month, got.day, got.hour, got.minute, got.second) == (2, 1, 3, 4, 5)


def test_bad_bounds_raise():
    for text in ("31/02/2024 00:00:00", "junk"):
        with pytest.raises(ValueError):
            parse_bound(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fast_decode_equals_full_type_check(spark, folder):
    import os

    from linkflow.functions.codecs import variant_fields, parse_position_variants
    from linkflow.sources.tables import position_messages
    from tests.compare import assert_same_rows

    records = position_messages(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    fast = decode_messages(records, keep=("partition", "offset")).select("partition", "offset", *FIELDS, "bad")
    parsed = records.select("partition", "offset", F.explode(F.array(parse_position_variants("value"))).alias("_v"))
    slow = variant_fields(F.col("_v"))
    full = parsed.select("partition", "offset", *[slow[f].alias(f) for f in FIELDS], (slow["bad_type"] | slow["malformed"]).alias("bad"))
    assert_same_rows(fast.collect(), full.collect(), folder)


def test_payloads_that_are_not_strict_json_are_bad(spark):
    # Deliberately corrupted payloads, made up for this test.
    ok = '{"name": "a}b", "speed": NaN}'
    payloads = {
        ok: False,
        '{"name": "a", "speed": "NaN"}': True,
        '{"name": "a", "speed": "Infinity"}': True,
        '{"name": "a", "speed": Infinity}': True,
        "{'name': 'a'}": True,
        '{"name": "a"} {"name": "b"}': True,
        '{"name": "a"} x}': True,
    }
    rows = [(None, bytearray(p.encode()), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE)).collect()
    assert {bytes(r["value"]).decode(): r["bad"] for r in decoded} == payloads
    assert [r["speed"] for r in decoded if r["speed"] is not None and r["speed"] == r["speed"]] == []


def test_tapped_payload_is_one_complete_value(spark):
    df = spark.createDataFrame([('{"a": 1} x',), ('{"a": 1}',), ("1, 2",), ("",)], "v string")
    assert [r[0] for r in df.select(parse_any_json("v").isNotNull()).collect()] == [False, True, False, False]


def test_endless_numbers_are_written_as_null(spark):
    df = spark.createDataFrame([(float("inf"), 1e300, 1.5)], "a double, b double, c double")
    text = df.select(encode_position(*[F.lit("x")] * 5, "a", "b", "c")).first()[0]
    assert text.endswith('"position":null,"spacing":null,"speed":1.5}')
