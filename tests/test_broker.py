import datetime as dt
import json
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import regex

from tests.conftest import tables
from tests.oracle import assert_same
from tributary.functions.text import hashtags
from tributary.operators import messages
from tributary.operators.learning import kmeans_centres
from tributary.plans import broker
from tributary.plans.sql import expected_sql
from tributary.sources.streams import first_offsets

EXACT = ["dedup_broker_records", "partition_offset_ranges", "topic_running_counts", "topic_window_counts", "replay_posts_from_time"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_expected_sql(spark, name, scale):
    df = getattr(broker, name)(spark, tables(scale))
    assert assert_same(df, expected_sql(name), tables(scale)) > 0


def _records(scale, table, distinct=False):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sel = "DISTINCT" if distinct else ""
    return con.execute(
        f"SELECT {sel} topic, \"partition\", \"offset\", value, epoch_us(\"timestamp\") "
        f"FROM read_parquet('{tables(scale)}/{table}.parquet')"
    ).fetchall()


FIELDS = ("idade", "altura", "peso")
RANGES = {"idade": (10, 50), "altura": (100, 200), "peso": (30, 100)}


def _object(payload):
    try:
        obj = json.loads(payload.decode("utf-8", "replace"), parse_int=lambda s: ("int", s), parse_float=lambda s: ("float", s))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _decode_model(payload):
    if payload is None or len(payload) == 0:
        return None
    obj = _object(payload)
    if obj is None:
        return (None, None, None)
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out.append(None)
        elif isinstance(v, tuple):
            out.append(v[1])
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        elif isinstance(v, str):
            out.append(v)
        else:
            out.append(json.dumps(v, separators=(",", ":")))
    return tuple(out)


def _reason_model(payload):
    if payload is None or len(payload) == 0:
        return "empty", None
    obj = _object(payload)
    if obj is None:
        return "not_object", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    if any(not (isinstance(obj[f], tuple) and obj[f][0] == "int") for f in FIELDS):
        return "not_integer", None
    values = tuple(int(obj[f][1]) for f in FIELDS)
    if any(not (RANGES[f][0] <= v <= RANGES[f][1]) for f, v in zip(FIELDS, values)):
        return "out_of_range", None
    return None, values


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decode_matches_json_model(spark, scale):
    expected = Counter((p, o, _decode_model(v)) for _, p, o, v, _ in _records(scale, "measure_messages"))
    got = Counter(
        (r.partition, r.offset, None if r.value is None else tuple(r.value))
        for r in broker.decode_measure_messages(spark, tables(scale)).collect()
    )
    assert got == expected
    flat = Counter(tuple(r) for r in broker.flatten_measure_messages(spark, tables(scale)).collect())
    assert flat == Counter((p, o, *(d or (None, None, None))) for (p, o, d), n in expected.items() for _ in range(n))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_and_quarantine_partition_the_records(spark, scale):
    rows = _records(scale, "measure_messages", distinct=True)
    typed_expected, quarantine_expected = {}, {}
    for _, p, o, v, us in rows:
        reason, values = _reason_model(v)
        if reason is None:
            typed_expected[(p, o)] = (us, values)
        else:
            quarantine_expected[(p, o)] = (reason, bytes(v) if v is not None else None)
    typed = broker.measure_messages_typed(spark, tables(scale)).collect()
    quarantine = broker.quarantine_measure_messages(spark, tables(scale)).collect()
    assert {
        (r.partition, r.offset): (int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000 + 0.5), (r.idade, r.altura, r.peso))
        for r in typed
    } == typed_expected
    assert len(typed) == len(typed_expected)
    assert {(r.partition, r.offset): (r.reason, r.value) for r in quarantine} == quarantine_expected
    assert len(quarantine) == len(quarantine_expected)
    assert Counter(r.reason for r in quarantine).keys() >= {"empty", "not_object", "missing_field", "not_integer"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measure_window_mean_matches_model(spark, scale):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for _, p, o, v, us in _records(scale, "measure_messages", distinct=True):
        reason, values = _reason_model(v)
        if reason is None:
            pane = us // 10_000_000
            for i in range(1, 4):
                acc = sums[(pane + i) * 10]
                acc[0] += 1
                for j in range(3):
                    acc[j + 1] += values[j]
    got = broker.measure_window_mean(spark, tables(scale)).collect()
    assert len(got) == len(sums)
    for r in got:
        acc = sums[int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp())]
        assert r.n_records == acc[0]
        assert (r.mean_idade, r.mean_altura, r.mean_peso) == pytest.approx(tuple(a / acc[0] for a in acc[1:]))


def _text(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tagging_and_table_match_model(spark, scale):
    tags = {"twitter": "<T> ", "facebook": "<F> ", "instagram": "<I> "}
    rows = _records(scale, "network_posts")
    expected = Counter(
        (t, p, o, None if v is None else tags[t] + _text(v)) for t, p, o, v, _ in rows if t in tags
    )
    got = Counter(tuple(r) for r in broker.tag_network_posts(spark, tables(scale)).collect())
    assert got == expected
    table = broker.network_posts_table(spark, tables(scale)).collect()
    assert Counter((r.topic, r.value) for r in table) == Counter((t, _text(v)) for t, p, o, v, _ in rows if t in tags)
    for r in table[:200]:
        assert len(r.timestamp) >= 19 and not r.timestamp.endswith("0") or "." not in r.timestamp


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_post_word_counts_match_model(spark, scale):
    expected = Counter()
    for t, p, o, v, _ in _records(scale, "network_posts", distinct=True):
        if v is not None:
            expected.update((t, w) for w in _text(v).split(" ") if w)
    got = {(r.topic, r.word): r.n for r in broker.post_word_counts(spark, tables(scale)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_comma_token_counts_match_model(spark, scale):
    expected = Counter()
    for _, p, o, v, _ in _records(scale, "measure_messages"):
        if v is not None:
            expected.update(_text(v).split(","))
    got = {r.word: r.n for r in broker.comma_token_counts(spark, tables(scale)).collect()}
    assert got == dict(expected)


# Made-up payloads covering each documented decoding and validation rule.
CASES = [
    (b'{"idade": 30, "altura": 170, "peso": 70}', ("30", "170", "70"), None),
    (b'  {"idade":30,"altura":170,"peso":94.5}\n', ("30", "170", "94.5"), "not_integer"),
    (b'{"idade": "30", "altura": 170, "peso": 70}', ("30", "170", "70"), "not_integer"),
    (b'{"IDADE": 3}', (None, None, None), "missing_field"),
    (b'{"idade": 30, "altura": null, "peso": 70, "x": 1}', ("30", None, "70"), "missing_field"),
    (b'{"idade": 9, "altura": 170, "peso": 70}', ("9", "170", "70"), "out_of_range"),
    (b'{"idade": 30, "altura": 170, "peso": true}', ("30", "170", "true"), "not_integer"),
    (b"\xef\xbb\xbf{\"idade\": 30}", (None, None, None), "not_object"),
    (b'{"idade": 3', (None, None, None), "not_object"),
    (b"oops", (None, None, None), "not_object"),
    (b'{"idade": 30, "altura": 170, "peso": 70}}', (None, None, None), "not_object"),
    (b'{"idade": 30, "altura": 170, "peso": 70} {"x": 1}', (None, None, None), "not_object"),
    (b'{"idade": 30, "altura": 170, "peso": 70} x}', (None, None, None), "not_object"),
    (b'{"idade": 30, "altura": 170, "peso": 94.0}', ("30", "170", "94.0"), "not_integer"),
    (b'{"idade": 30, "altura": 1E2, "peso": 94.50}', ("30", "1E2", "94.50"), "not_integer"),
    (b"[]", (None, None, None), "not_object"),
    (b"null", (None, None, None), "not_object"),
    (b"{}", (None, None, None), "missing_field"),
    (b"", None, "empty"),
    (None, None, "empty"),
]


def test_payload_rules(spark):
    df = spark.createDataFrame(
        [("topic", 0, i, v) for i, (v, _, _) in enumerate(CASES)],
        "topic string, partition int, offset long, value binary",
    )
    decoded = {r.offset: (None if r.value is None else tuple(r.value)) for r in broker.decode_measures(df).collect()}
    reasons = {r.offset: r.reason for r in messages.classify_integer_fields(df, RANGES).collect()}
    for i, (_, want_decoded, want_reason) in enumerate(CASES):
        assert decoded[i] == want_decoded, (i, CASES[i])
        assert reasons[i] == want_reason, (i, CASES[i])


def test_published_measures_decode_to_the_records(spark):
    source = broker.typed_measures(spark.read.parquet(tables("odd") + "/measure_messages.parquet"))
    published = broker.publish_measure_messages(spark, tables("odd"))
    assert published.count() == source.count() > 0
    assert published.where("key is not null or topic <> 'topic'").count() == 0
    texts = [bytes(r.value).decode("utf-8") for r in published.select("value").collect()]
    assert all(" " not in t and t.startswith('{"idade":') for t in texts)
    back = messages.classify_integer_fields(published, broker.MEASURE_RANGES)
    assert back.where("reason is not null").count() == 0
    cols = ["partition", "offset", "idade", "altura", "peso"]
    got = Counter(tuple(r) for r in back.select(*cols).collect())
    assert got == Counter(tuple(r) for r in source.select(*cols).collect())


def test_generated_measures_are_seeded_uniform_and_decodable(spark):
    first = broker.generate_measure_messages(spark, tables("sf0.01"))
    again = broker.generate_measure_messages(spark, tables("sf0.01"))
    other = broker.generate_measure_messages(spark, tables("sf0.01"), seed=7)
    slots = spark.read.parquet(tables("sf0.01") + "/measure_messages.parquet").select("partition", "offset").distinct()
    assert first.count() == slots.count() == first.select("partition", "offset").distinct().count()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.join(other, ["partition", "offset", "idade", "altura", "peso"]).count() < first.count() / 10
    rows = first.collect()
    for name, (lo, hi) in broker.MEASURE_RANGES.items():
        counts = Counter(getattr(r, name) for r in rows)
        assert set(counts) == set(range(lo, hi + 1)), name
        expected = len(rows) / (hi - lo + 1)
        assert max(counts.values()) < 2 * expected and min(counts.values()) > expected / 3, name
    for r in rows[:200]:
        assert json.loads(bytes(r.value)) == {"idade": r.idade, "altura": r.altura, "peso": r.peso}


def test_uniform_integer_depends_only_on_seed_field_and_id(spark):
    from pyspark.sql import functions as F

    from tributary.functions.seeded import uniform_integer

    ids = spark.range(60_000).repartition(7)
    draws = ids.select("id", uniform_integer(3, "die", F.col("id"), 1, 6).alias("v"))
    counts = {r.v: r["count"] for r in draws.groupBy("v").count().collect()}
    assert set(counts) == {1, 2, 3, 4, 5, 6}
    assert all(abs(c / 60_000 - 1 / 6) < 0.01 for c in counts.values())
    same = spark.range(60_000).select("id", uniform_integer(3, "die", F.col("id"), 1, 6).alias("v"))
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, same.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trending_hashtags_match_model(spark, scale):
    posts = Counter()
    for topic, _, _, value, micros in _records(scale, "network_posts", distinct=True):
        if topic in broker.NETWORK_TAGS and value is not None:
            found = regex.findall(r"#([\p{L}\p{M}\p{Nd}_]+)", bytes(value).decode("utf-8", "replace"))
            posts.update((micros // 3_600_000_000, topic, tag) for tag in {t.lower() for t in found})
    ranked = defaultdict(list)
    for (hour, topic, tag), n in sorted(posts.items(), key=lambda x: (-x[1], x[0][2])):
        ranked[hour, topic].append((tag, n))
    expected = {(hour, topic, i + 1, tag, n) for (hour, topic), tags in ranked.items() for i, (tag, n) in enumerate(tags[:10])}
    rows = broker.trending_hashtags(spark, tables(scale)).selectExpr("unix_seconds(window_start) DIV 3600", "topic", "position", "hashtag", "n_posts")
    assert {tuple(r) for r in rows.collect()} == expected and expected


def test_hashtags_of_odd_texts(spark):
    # Made-up posts.
    cases = {"#gol, #GOL #x_1": ["gol", "x_1"], "# gol ## #-a": [], "#a#b": ["a", "b"], "#Ação!": ["ação"], "": [], None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", hashtags("t")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_cluster_centres_are_means_of_their_records(spark):
    centres = broker.measure_cluster_centres(spark, tables("sf0.001")).collect()
    records = broker.typed_measures(spark.read.parquet(f"{tables('sf0.001')}/measure_messages.parquet")).select("idade", "altura", "peso").toPandas().to_numpy()
    widths = np.array([40, 100, 70])
    middles = np.array([[c.idade, c.altura, c.peso] for c in centres]) / widths
    nearest = (((records / widths)[:, None] - middles) ** 2).sum(axis=2).argmin(axis=1)
    assert len(centres) == 4 and sum(c.n_records for c in centres) == len(records)
    for i, middle in enumerate(middles):
        assert np.linalg.norm((records / widths)[nearest == i].mean(axis=0) - middle) < 0.02
    assert centres == broker.measure_cluster_centres(spark, tables("sf0.001")).collect()


def test_few_distinct_points_are_their_own_centres(spark):
    points = spark.createDataFrame([(1, 10, 3), (2, 20, 5)], "a int, b int, n long")
    found = kmeans_centres(points, {"a": 1, "b": 10}, "n", k=4).orderBy("a").collect()
    assert [tuple(r) for r in found] == [(0, 1.0, 10.0, 3), (1, 2.0, 20.0, 5)]
    assert kmeans_centres(points.limit(0), {"a": 1, "b": 10}, "n", k=4).count() == 0


@pytest.mark.parametrize(
    "start, expected",
    [
        ("earliest", {0: 0, 1: 0}),
        ("latest", {0: 8, 1: 3}),
        ("2024-05-06T10:00:00Z", {0: 6, 1: 3}),
        ('{"t": {"0": 7}}', {0: 7, 1: 0}),
        ('{"t": {"0": -1, "1": -2}}', {0: 8, 1: 0}),
    ],
)
def test_first_offsets(spark, start, expected):
    at = lambda hour: dt.datetime(2024, 5, 6, hour, tzinfo=dt.timezone.utc)
    rows = [("t", 0, 5, at(9)), ("t", 0, 6, at(10)), ("t", 0, 7, at(9)), ("t", 1, 1, at(8)), ("t", 1, 2, at(9))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    assert {r.partition: r.first_offset for r in first_offsets(records, start).collect()} == expected


def test_clusters_hold_the_records_nearest_to_their_mean(spark):
    found = broker.measure_kmeans(spark, tables("sf0.001"), k=4).toPandas()
    typed = broker.measure_messages_typed(spark, tables("sf0.001")).toPandas()
    key = ["partition", "offset", "idade", "altura", "peso"]
    assert sorted(map(tuple, found[key].values.tolist())) == sorted(map(tuple, typed[key].values.tolist()))
    scaled = (found[["idade", "altura", "peso"]] - found[["idade", "altura", "peso"]].mean()) / found[["idade", "altura", "peso"]].std()
    centres = scaled.groupby(found["cluster"]).mean()
    assert len(centres) == 4
    distances = ((scaled.to_numpy()[:, None, :] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    # The fit stops before the last few records at the borders have settled.
    assert (centres.index.to_numpy()[distances.argmin(axis=1)] == found["cluster"]).mean() > 0.95
