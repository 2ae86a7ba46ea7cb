"""Jobs whose results are made from what each micro-batch adds: whole results, restarts and late rows."""

import json
import os
import re
import subprocess
import sys
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same
from tests.test_streaming import ACTIVITY_GLOB, POST_GLOB, _restart, _rows
from tributary.plans import activity, broker, investments, lines, watch
from tributary.plans.sql import expected_sql
from tributary.streaming import sinks


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query", [watch.watched_word_counts, activity.recording_sessions, investments.investment_concentration], ids=lambda q: q.__name__)
def test_results_equal_their_statements(spark, query, scale):
    assert assert_same(query(spark, tables(scale)), expected_sql(query.__name__), tables(scale)) > 0


def test_words_join_the_watch_list_between_batches(spark, tmp_path):
    # Made-up lines; "Gol" is watched only from the second batch on.
    feed, watched = tmp_path / "feed", tmp_path / "watched.json"
    entry = lambda word: json.dumps({"word": word, "from": "2024-05-06T10:00:00Z", "until": "2024-05-06T10:00:20Z"}) + "\n"
    run = lambda: sinks.run_to_end(watch.watched_word_counts_job(
        spark, str(feed), str(watched), str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger="available-now", file_format="json"))

    def land(name, *rows):
        feed.mkdir(exist_ok=True)
        (feed / name).write_text("".join(json.dumps({"value": v, "ts": f"2024-05-06T10:00:{s:02d}Z"}) + "\n" for v, s in rows))

    watched.write_text(entry("santos"))
    land("a", ("Santos gol SANTOS", 1), ("santos gol", 5))
    run()
    live = {(r.window_end.second, r.word): r.n for r in spark.table("global_temp.watched_word_counts").collect()}
    assert live == {(2, "santos"): 2, (4, "santos"): 2, (6, "santos"): 3}
    watched.write_text(entry("santos") + entry("gol") + "not a watch list entry\n")
    land("b", ("gol", 7), ("late santos", 3), ("santos gol", 30))
    run()
    counts = {(r.window_end.second, r.word): r.n for r in watch.read_watched_word_counts(spark, str(tmp_path / "out"), str(watched)).collect()}
    assert counts == {(e, "santos"): 2 + (e > 3) + (e > 5) for e in range(2, 21, 2)} | {(e, "gol"): int(e > 7) for e in range(2, 21, 2)}


def test_sessions_and_mentions_resume_after_restart(spark, tmp_path):
    def sessions(src, out, ckpt):
        return [activity.recording_sessions_job(spark, src, out, ckpt, file_format="parquet", file_glob=ACTIVITY_GLOB)]

    def mentions(src, out, ckpt):
        return [broker.mention_responses_job(spark, src, out, ckpt, file_glob=POST_GLOB)]

    after, again = _restart(tmp_path / "a", "activity_readings", "activity_readings.parquet", sessions, lambda out: activity.read_recording_sessions(spark, out))
    assert _rows(after) == _rows(activity.recording_sessions(spark, tables("odd"))) == _rows(again)
    after, again = _restart(tmp_path / "m", "network_posts", "network_posts.parquet", mentions, lambda out: broker.read_mention_responses(spark, out))
    assert _rows(after) == _rows(broker.mention_responses(spark, tables("odd"))) == _rows(again)
    assert _rows(spark.table("global_temp.mention_responses")) == _rows(after)


def test_answers_are_the_next_posts_of_mentioned_authors(spark):
    posts = {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(os.path.join(tables("odd"), "network_posts.parquet")).to_pylist() if r["topic"] in broker.NETWORK_TAGS}
    text = lambda value: (value or b"").decode("utf-8", "replace")
    posted = {}
    for r in posts.values():
        if r["key"] is not None:
            posted.setdefault(text(r["key"]).lower(), []).append(r["timestamp"])
    expected = []
    for key, r in posts.items():
        for handle in {h.lower() for h in re.findall(r"@(\w+)", text(r["value"]))}:
            later = [t for t in posted.get(handle, []) if timedelta(0) < t - r["timestamp"] <= timedelta(minutes=10)]
            expected.append((*key, handle, r["timestamp"].replace(tzinfo=None), min(later).replace(tzinfo=None) if later else None))
    found = [tuple(r) for r in broker.mention_responses(spark, tables("odd")).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(r[-1] for r in found) and any(r[-1] is None for r in found)


def test_an_answer_may_come_at_the_last_moment_but_not_at_once(spark):
    at = lambda s: datetime(2024, 5, 6, 10) + timedelta(seconds=s)
    asked = spark.createDataFrame([("ana", at(0)), ("ana", at(5)), ("bo", at(1)), (None, at(1))], "handle string, mentioned_at timestamp")
    posts = spark.createDataFrame([("ana", at(5)), ("ana", at(605)), ("bo", at(602)), (None, at(2))], "author string, posted_at timestamp")
    found = broker.messages.first_answers(asked, posts, 600).collect()
    assert {(r.handle, r.mentioned_at): r.answered_at for r in found} == {("ana", at(0)): at(5), ("ana", at(5)): at(605), ("bo", at(1)): None, (None, at(1)): None}


def test_the_measurement_feed_repeats_nothing_after_a_restart(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        sinks.run_to_end(broker.endless_measurements_job(spark, out, ckpt, 40, trigger="available-now"))
    feed = spark.read.parquet(out)
    assert sorted(r.number for r in feed.collect()) == list(range(80))
    decoded = broker.typed_measures(feed.select(F.lit("topic").alias("topic"), F.lit(0).alias("partition"), F.col("number").alias("offset"), F.current_timestamp().alias("timestamp"), "value"))
    assert decoded.count() == 80


def test_small_results_replace_each_other(spark, tmp_path):
    # Made-up lines, one file per batch.
    source, out = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    for n in range(5):
        (source / f"{n}.txt").write_text("casa\n")
    feed = spark.readStream.option("maxFilesPerTrigger", 1).text(str(source))
    sinks.run_to_end(sinks.replaced_table(feed.groupBy("value").count(), str(out), str(tmp_path / "ckpt")))
    assert sinks.read_replaced_table(spark, str(out)).collect() == [("casa", 5)]
    assert len([f for f in os.listdir(out) if f.startswith("batch_id=")]) == 2


def test_state_is_kept_by_rocksdb_and_settings_come_back(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("a b a\n")
    sinks.run_to_end(lines.running_word_counts_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")))
    offsets = (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offsets
    assert all(spark.conf.get(name, None) != value for name, value in sinks.STATE_STORE.items())


def test_finished_files_leave_the_drop(spark, tmp_path):
    drop, archive = tmp_path / "drop", tmp_path / "archive"
    drop.mkdir()
    reading = {"User": "a", "gt": "walk", "Model": "m", "Device": "m_1", "Arrival_Time": 1, "Creation_Time": 1, "x": 0.0, "y": 0.0, "z": 0.0}
    run = lambda: sinks.run_to_end(activity.filter_activity_job(spark, str(drop), "archived_activity", str(tmp_path / "table"), str(tmp_path / "ckpt"), archive=str(archive)))
    for start in (0, 3, 6):
        for n in range(start, start + 3):
            (drop / f"{n}.json").write_text(json.dumps(reading | {"Index": n, "Arrival_Time": n}) + "\n")
        run()
    spark.sql("REFRESH TABLE archived_activity")
    assert sorted(r.Arrival_Time for r in spark.table("archived_activity").collect()) == list(range(9))
    left, moved = {f for f in os.listdir(drop) if f.endswith(".json")}, {f for _, _, files in os.walk(archive) for f in files if f.endswith(".json")}
    assert len(moved) >= 5 and not left & moved and len(left | moved) == 9


def test_the_console_job_prints_its_rows(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("item7 none\nitem8\n")
    command = [sys.executable, "-m", "tributary", "print-digit-tokens", str(tmp_path / "in"), str(tmp_path / "ckpt"), "--trigger", "available-now"]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = {"PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell", "PYTHONPATH": root}
    shown = subprocess.run(command, capture_output=True, text=True, env=os.environ | settings, cwd=tmp_path, timeout=120)
    assert "item7" in shown.stdout and "item8" in shown.stdout and "none" not in shown.stdout
