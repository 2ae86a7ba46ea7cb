import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tributary.operators import activity as ops
from tributary.plans import activity

EXACT = [
    "activity_dwell_times",
    "infer_activity_schema",
    "activity_json_lines_roundtrip",
    "dedup_activity_readings",
    "activity_counts_by_user",
    "activity_window_counts",
    "live_activity_window_counts",
    "acceleration_outliers",
    "accelerometer_window_mean",
    "activity_bouts",
    "activity_transitions",
    "latest_activity_per_user",
    "filter_activity_stream",
]


def test_json_lines_roundtrip_is_bit_exact(spark):
    back = activity.activity_json_lines_roundtrip(spark, tables("odd"))
    src = spark.read.parquet(tables("odd") + "/activity_readings.parquet")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def _duck(sql):
    con = duckdb.connect()
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_within_rank_error(spark, scale):
    path = f"{tables(scale)}/activity_readings.parquet"
    rows = _duck(f"SELECT DISTINCT Device, \"Index\", Arrival_Time, Creation_Time FROM read_parquet('{path}')")
    lags, bad = defaultdict(list), defaultdict(int)
    for device, _, arrival, creation in rows:
        if creation < (arrival - 86_400_000) * 1_000_000:
            bad[device] += 1
        else:
            lags[device].append((arrival * 1_000_000 - creation) / 1_000_000)
    got = activity.arrival_lag_quantiles(spark, tables(scale)).collect()
    assert {r.Device for r in got} == {d for d, *_ in rows}
    for r in got:
        values = sorted(lags[r.Device])
        n = len(values)
        assert r.n_readings == n and r.n_bad_clock == bad[r.Device]
        for q, p in ((r.p50, 0.5), (r.p99, 0.99)):
            if n == 0:
                assert q is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_by_window_within_bounds(spark, scale):
    path = f"{tables(scale)}/activity_readings.parquet"
    rows = _duck(
        f"SELECT Arrival_Time // 60000 * 60, count(*), count(DISTINCT \"User\") FROM read_parquet('{path}') "
        "WHERE \"User\" IS NOT NULL GROUP BY 1"
    )
    exact = {w: (n, u) for w, n, u in rows}
    got = activity.approx_distinct_users_by_window(spark, tables(scale)).collect()
    assert len(got) == len(exact)
    for r in got:
        n, users = exact[int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())]
        assert r.n_rows == n
        assert r.n_users == users if users < 100 else abs(r.n_users - users) <= 0.05 * users


# Hand-built readings: a user whose runs cross time buckets, ties in time, nulls.
def _readings(spark, rows):
    full = [(t, t * 1_000_000, dev, idx, "m", user, gt, 0.0, 0.0, 0.0) for user, gt, t, dev, idx in rows]
    return spark.createDataFrame(
        full,
        "Arrival_Time long, Creation_Time long, Device string, Index long, Model string, User string, "
        "gt string, x double, y double, z double",
    )


def test_bouts_cross_bucket_edges_and_break_ties_by_device(spark):
    rows = [
        ("u", "sit", 100, "d1", 0),
        ("u", "sit", 900, "d1", 1),
        ("u", "sit", 1500, "d1", 2),  # next bucket, same bout
        ("u", "walk", 2500, "d1", 3),
        ("u", "walk", 2500, "d2", 0),  # same time, ordered after d1
        ("u", "sit", 2500, "d3", 0),
        ("u", "sit", 9000, "d1", 4),
        ("u", None, 9500, "d1", 5),
        ("v", "bike", 100, "d9", 0),
    ]
    bouts = ops.activity_bouts(_readings(spark, rows), bucket_ms=1000).orderBy("User", "bout_no").collect()
    got = [(b.User, b.gt, b.bout_start, b.bout_end, b.n_readings) for b in bouts]
    assert got == [
        ("u", "sit", 100, 1500, 3),
        ("u", "walk", 2500, 2500, 2),
        ("u", "sit", 2500, 9000, 2),
        ("v", "bike", 100, 100, 1),
    ]
    trans = {(t.from_gt, t.to_gt): (t.n_transitions, t.n_users) for t in ops.activity_transitions(_readings(spark, rows), bucket_ms=1000).collect()}
    assert trans == {("sit", "walk"): (1, 1), ("walk", "sit"): (1, 1)}


@pytest.mark.parametrize("bucket_ms", [1, 1000, 60_000, 10_000_000])
def test_bouts_do_not_depend_on_bucket_size(spark, bucket_ms):
    df = ops.distinct_readings(spark.read.parquet(tables("odd") + "/activity_readings.parquet"))
    base = Counter(map(tuple, ops.activity_bouts(df, bucket_ms=1000).collect()))
    other = Counter(map(tuple, ops.activity_bouts(df, bucket_ms=bucket_ms).collect()))
    assert base == other and sum(base.values()) > 0


def test_latest_reading_is_not_replaced_by_late_one(spark):
    rows = [("u", "sit", 5000, "d1", 7), ("u", "walk", 3000, "d1", 9), ("u", "run", 5000, "d0", 7)]
    got = ops.latest_per_key(_readings(spark, rows), "User", activity.LATEST_ORDER, ("Device", "gt")).collect()
    assert [(r.User, r.Device, r.gt) for r in got] == [("u", "d1", "sit")]


def test_classifier_beats_majority_label_on_held_out_readings(spark):
    readings = spark.read.parquet(tables("sf0.01") + "/activity_readings.parquet")
    predicted = activity.activity_classifier(spark, tables("sf0.01"))
    truth = activity.labelled_readings(readings).where("Index % 5 = 0").select("Device", "Index", "gt")
    joined = truth.join(predicted, ["Device", "Index"], "left")
    rows = joined.groupBy("gt").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col("gt")).cast("int")).alias("hits")
    ).collect()
    n = sum(r.n for r in rows)
    assert predicted.count() == n and predicted.select("Device", "Index").distinct().count() == n
    accuracy = sum(r.hits or 0 for r in rows) / n
    majority = max(r.n for r in rows) / n
    assert accuracy >= majority + 0.2, (accuracy, majority)
    labels = {r.predicted for r in predicted.select("predicted").distinct().collect()}
    assert labels <= {"stand", "sit", "walk", "bike", "stairsup", "stairsdown"}


def test_dwell_runs_until_the_next_bout_starts(spark):
    rows = [
        ("u", "sit", 100, "d1", 0),
        ("u", "sit", 900, "d1", 1),
        ("u", "walk", 2500, "d1", 2),
        ("u", "sit", 9000, "d1", 3),
        ("v", "bike", 50, "d2", 0),
        ("v", "bike", 80, "d2", 1),
    ]
    bouts = ops.activity_bouts(_readings(spark, rows), bucket_ms=1000)
    got = {(r.User, r.gt): (r.n_bouts, r.n_readings, r.dwell_ms, r.longest_bout_ms) for r in ops.dwell_times(bouts).collect()}
    assert got == {
        ("u", "sit"): (2, 3, 2400, 2400),
        ("u", "walk"): (1, 1, 6500, 6500),
        ("v", "bike"): (1, 2, 30, 30),
    }


def test_classifier_takes_any_number_of_categories(spark):
    from tributary.operators.learning import label_classifier

    rows = [(float(i % 7), f"model-{i % 40}", "even" if i % 40 % 2 == 0 else "odd") for i in range(400)]
    model, to_text = label_classifier(spark.createDataFrame(rows, "x double, model string, label string"), "label", ["x"], ["model"])
    assert to_text.transform(model.transform(spark.createDataFrame([(1.0, "unseen")], "x double, model string"))).count() == 1


def test_an_empty_user_name_is_a_user(spark):
    from tributary.operators.sketches import distinct_estimate

    users = spark.createDataFrame([("w", ""), ("w", "a"), ("w", "a"), ("w", None)], "w string, user string")
    assert distinct_estimate(users, ["w"], "user", "n").first()["n"] == 2
