"""Field types of JSON payloads against Python's own parser."""

import datetime as dt
import json

import pytest

from tests.conftest import tables
from tributary.plans import broker

TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def plain_profile(rows):
    """(field, type) -> (records, first time, last time) of distinct broker records."""
    found = {}
    for r in {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values():
        try:
            fields = json.loads(bytes(r["value"]).decode("utf-8").strip(" \t\n\r"))
        except (TypeError, ValueError):
            continue
        for field, value in fields.items() if isinstance(fields, dict) else ():
            n, first, last = found.get((field, TYPES[type(value)]), (0, r["timestamp"], r["timestamp"]))
            found[field, TYPES[type(value)]] = n + 1, min(first, r["timestamp"]), max(last, r["timestamp"])
    return found


def as_dict(df):
    return {(r["field"], r["json_type"]): (r["n_records"], r["first_seen"], r["last_seen"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_of_stored_messages(spark, scale):
    rows = spark.read.parquet(f"{tables(scale)}/measure_messages.parquet").collect()
    expected = plain_profile(rows)
    assert expected and as_dict(broker.measure_payload_profile(spark, tables(scale))) == expected


def test_profile_of_odd_payloads(spark):
    # Payloads made up for the test, many of them broken on purpose.
    payloads = [
        b'{"a": 94, "A": 94.0, "b": "94", "c": 1e3, "d": null, "e": {"a": 1}, "f": [1], "g": true}', b' {"a": 12345678901234567890} \n',
        b'{"a": 1, "a": 2, "b": 0.5}', b'{"a": 1} x', b'{"a": 1}, "x": {"b": 1}', b'{"a": 1}{"b": 2}', b"\xef\xbb\xbf{}", b'{"a": "\xff"}',
        b'{"a": 1', b"", b"[]", b"{}", b"null", b'"a"', None, b'{"": -0, "x.y": -1.50}',
    ]
    start = dt.datetime(2024, 5, 6, 9)
    rows = [("t", 0, i, start + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows + rows[:3], "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert as_dict(broker.payload_profile(df)) == plain_profile(df.collect())
