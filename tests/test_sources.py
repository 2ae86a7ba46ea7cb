"""Choosing a source from its address: sockets, folders and broker subscriptions."""

import json

import pytest

from tributary.sources import streams
from tributary.sources.json_files import read_json_document, write_json_array_documents


@pytest.mark.parametrize(
    "source, expected",
    [
        ("localhost:9999", ("localhost", 9999)),
        ("socket://feed.example:7000", ("feed.example", 7000)),
        ("/landing/lines", None),
        ("hdfs://nn:8020/landing", None),
        ("lines:abc", None),
    ],
)
def test_socket_addresses(source, expected):
    assert streams.parse_socket_address(source) == expected


def test_socket_feed_has_line_schema_without_connecting(spark):
    # Declaring the stream opens no connection; only starting a query would.
    feed = streams.read_line_feed(spark, "localhost:9999")
    assert feed.isStreaming
    assert [f.name for f in feed.schema.fields] == ["value", "ts"]


def test_broker_subscription_needs_topics(spark):
    with pytest.raises(ValueError):
        streams.broker_source(spark, "kafka://broker:9092", None)


def test_broker_subscription_uses_the_kafka_source(spark):
    try:
        df = streams.broker_source(spark, "kafka://broker:9092", ["topic"])
    except Exception as error:  # the connector package is not on this classpath
        assert "kafka" in str(error).lower()
    else:
        assert df.isStreaming and "value" in df.columns


def test_json_documents_have_a_bounded_number_of_rows(spark, tmp_path):
    for n in (0, 6, 7):
        path = str(tmp_path / str(n))
        write_json_array_documents(spark.range(n).coalesce(1), path, rows_per_document=3)
        documents = [json.loads(f.read_text()) for f in sorted((tmp_path / str(n)).glob("part-*"))]
        assert sorted(r["id"] for d in documents for r in d) == list(range(n))
        assert max(map(len, documents)) <= 3
        assert read_json_document(spark, path, spark.range(0).schema).count() == n
