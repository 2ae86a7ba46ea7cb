"""Stream jobs survive a stop and restart: no row is lost and none is repeated.

Each job first runs over the later half of a table (split by its time column),
stops, and is started again with the same checkpoint after the earlier half,
all of it late, has landed in its input folder. Only the job with a lateness
limit gets the halves in order. Its output must equal one
run over the whole table. A third run with no new input must change nothing.
"""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tributary.plans import activity, broker, lines
from tributary.sources.tables import stream_source
from tributary.streaming import sinks


TIME_COLUMN = {
    "text_lines": "ts",
    "activity_readings": "Arrival_Time",
    "measure_messages": "timestamp",
    "network_posts": "timestamp",
}


def _first_half(table: str, folder: str, glob_name: str, late: bool):
    """Write one half of the table into ``folder``, the later one if the rest is to be ``late``; return a function landing the rest."""
    data = pq.read_table(os.path.join(tables("odd"), f"{table}.parquet")).sort_by([(TIME_COLUMN[table], "descending" if late else "ascending")])
    cut = data.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    pq.write_table(data.slice(0, cut), os.path.join(folder, f"a-{glob_name}"))

    def land_rest() -> None:
        pq.write_table(data.slice(cut), os.path.join(folder, f"b-{glob_name}"))

    return land_rest


def _rows(df, exclude=()):
    cols = [c for c in df.columns if c not in exclude]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _whole_folder(tmp_path, table: str, glob_name: str) -> str:
    folder = str(tmp_path / "whole")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pq.read_table(os.path.join(tables("odd"), f"{table}.parquet")), os.path.join(folder, glob_name))
    return folder


def _restart(tmp_path, table, glob_name, start, read, late=True):
    """Run ``start`` on half the input, land the rest, run again twice; return the reads."""
    src = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land_rest = _first_half(table, src, glob_name, late)
    for query in start(src, out, ckpt):
        sinks.run_to_end(query)
    land_rest()
    for query in start(src, out, ckpt):
        sinks.run_to_end(query)
    after_restart = read(out)
    for query in start(src, out, ckpt):
        sinks.run_to_end(query)
    return after_restart, read(out)


LINE_GLOB = "*text_lines.parquet"


def _line_job(spark, job):
    def start(src, out, ckpt):
        return [job(spark, src, out, ckpt, trigger="available-now", file_format="parquet", file_glob=LINE_GLOB)]

    return start


@pytest.mark.parametrize(
    "job, query, read",
    [
        (lines.digit_suffix_tokens_job, lines.digit_suffix_tokens, "files"),
        (lines.nonspace_line_length_job, lines.nonspace_line_length, "files"),
        (lines.ingest_text_lines_job, lines.ingest_text_lines, "files"),
        (lines.vowel_histogram_job, lines.vowel_histogram, "table"),
        (lines.running_word_counts_job, lines.running_word_counts, ("token",)),
    ],
    ids=["digit_suffix", "nonspace_length", "ingest", "vowel_histogram", "running_word_counts"],
)
def test_line_jobs_resume_after_restart(spark, tmp_path, job, query, read):
    if read == "files":
        reader = spark.read.parquet
    elif read == "table":
        def reader(out):
            return sinks.read_replaced_table(spark, out)
    else:
        def reader(out, keys=read):
            return sinks.read_changelog_latest(spark, out, list(keys))
    after, again = _restart(tmp_path, "text_lines", "text_lines.parquet", _line_job(spark, job), reader)
    whole = query(spark, _whole_folder(tmp_path, "text_lines", "text_lines.parquet"))
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


@pytest.mark.parametrize(
    "job, query, read",
    [
        (lines.club_window_counts_job, lines.club_window_counts, lines.read_club_window_counts),
        (lines.info_window_counts_job, lines.info_window_counts, lines.read_info_window_counts),
        (lines.club_window_counts_job, lines.club_window_counts_with_zeros, partial(lines.read_club_window_counts, zeros=True)),
        (lines.info_window_counts_job, lines.info_window_counts_with_zeros, partial(lines.read_info_window_counts, zeros=True)),
    ],
    ids=["club", "info", "club with zeros", "info with zeros"],
)
def test_window_counts_resume_after_restart(spark, tmp_path, job, query, read):
    def reader(out):
        return read(spark, out)

    after, again = _restart(tmp_path, "text_lines", "text_lines.parquet", _line_job(spark, job), reader)
    whole = query(spark, _whole_folder(tmp_path, "text_lines", "text_lines.parquet"))
    assert _rows(after) == _rows(whole.select(*after.columns))
    assert _rows(again) == _rows(after)


def test_number_window_state_resumes_after_restart(spark, tmp_path):
    after, again = _restart(
        tmp_path, "text_lines", "text_lines.parquet", _line_job(spark, lines.number_window_mean_job),
        lambda out: lines.read_number_window_mean(spark, out),
    )
    whole = lines.number_window_mean(spark, _whole_folder(tmp_path, "text_lines", "text_lines.parquet"))
    assert _rows(after) == _rows(whole.select(*after.columns))
    assert _rows(again) == _rows(after)


def test_closed_windows_resume_after_restart(spark, tmp_path):
    # Pane and window state both come back from the checkpoint.
    after, again = _restart(
        tmp_path, "text_lines", "text_lines.parquet", _line_job(spark, lines.watermarked_window_counts_job),
        spark.read.parquet, late=False,
    )
    whole = lines.watermarked_window_counts(spark, _whole_folder(tmp_path, "text_lines", "text_lines.parquet"))
    assert after.count() > 0
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


def test_watermark_drops_late_lines_and_closes_windows(spark, tmp_path):
    # Made-up feed: three on-time mentions, then a line an hour late that the
    # one-minute lateness limit must drop.
    src = tmp_path / "feed"
    src.mkdir()
    rows = [
        ("santos fla", "2024-05-06 10:00:01"),
        ("Santos", "2024-05-06 10:00:03"),
        ("nothing here", "2024-05-06 10:05:00"),
    ]
    late = [("santos", "2024-05-06 09:00:00")]
    schema = "value string, ts timestamp"

    def land(name, data):
        spark.createDataFrame(data, "value string, ts string").select(
            "value", F.to_timestamp("ts").alias("ts")
        ).coalesce(1).write.parquet(str(tmp_path / name))
        part = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        os.rename(tmp_path / name / part, src / f"{name}-text_lines.parquet")

    land("first", rows)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        sinks.run_to_end(
            lines.watermarked_window_counts_job(
                spark, str(src), out, ckpt, trigger="available-now", file_format="parquet",
                file_glob=LINE_GLOB, lateness="1 minute",
            )
        )

    run()
    land("late", late)
    run()
    got = spark.read.parquet(out)
    assert spark.read.schema(schema).parquet(str(src)).count() == 4

    # 30-second windows every 2 seconds: a row at second t lies in the 15
    # windows ending at the even seconds in (t, t + 30].
    def ends(second):
        first = second + 1 if second % 2 else second + 2
        return [f"2024-05-06 10:00:{e:02d}" for e in range(first, second + 31, 2)]

    expected = sorted([(e, "santos", 1) for e in ends(1)] + [(e, "Santos", 1) for e in ends(3)])
    rows = sorted((r.window_end.strftime("%Y-%m-%d %H:%M:%S"), r.token, r.n) for r in got.collect())
    assert rows == expected


ACTIVITY_GLOB = "*activity_readings.parquet"


def test_dedup_readings_resume_without_repeats(spark, tmp_path):
    def start(src, out, ckpt):
        return [activity.dedup_readings_job(spark, src, out, ckpt, file_format="parquet", file_glob=ACTIVITY_GLOB)]

    after, again = _restart(tmp_path, "activity_readings", "activity_readings.parquet", start, lambda out: spark.read.parquet(out).drop(sinks.BATCH_COLUMN))
    assert after.count() == after.select("Device", "Index").distinct().count()
    whole = spark.read.parquet(os.path.join(tables("odd"), "activity_readings.parquet"))
    assert _rows(after) == _rows(whole.dropDuplicates(["Device", "Index"]))
    assert _rows(again) == _rows(after)


def test_latest_activity_upserts_resume(spark, tmp_path):
    def start(src, out, ckpt):
        return [activity.latest_activity_job(spark, src, out, ckpt, file_format="parquet", file_glob=ACTIVITY_GLOB)]

    def read(out):
        return activity.read_latest_activity(spark, out)

    after, again = _restart(tmp_path, "activity_readings", "activity_readings.parquet", start, read)
    whole = activity.latest_activity_per_user(
        spark, _whole_folder(tmp_path, "activity_readings", "activity_readings.parquet")
    )
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


def test_filter_activity_table_resumes(spark, tmp_path):
    def start(src, out, ckpt):
        return [activity.filter_activity_job(
            spark, src, "restart_activity", out, ckpt, file_format="parquet", file_glob=ACTIVITY_GLOB
        )]

    after, again = _restart(
        tmp_path, "activity_readings", "activity_readings.parquet", start,
        lambda out: spark.read.parquet(out),
    )
    spark.sql("REFRESH TABLE restart_activity")
    whole = spark.read.parquet(os.path.join(tables("odd"), "activity_readings.parquet"))
    assert _rows(after) == _rows(activity.select_activity(whole))
    assert _rows(spark.table("restart_activity")) == _rows(after)
    assert _rows(again) == _rows(after)


MEASURE_GLOB = "*measure_messages.parquet"
POST_GLOB = "*network_posts.parquet"


def test_measure_validation_resumes(spark, tmp_path):
    def start(src, out, ckpt):
        return [broker.validate_measures_job(spark, src, out, ckpt, file_glob=MEASURE_GLOB)]

    def read(out):
        return spark.read.parquet(f"{out}/typed").drop(sinks.BATCH_COLUMN)

    after, again = _restart(tmp_path, "measure_messages", "measure_messages.parquet", start, read)
    whole = broker.measure_messages_typed(spark, _whole_folder(tmp_path, "measure_messages", "measure_messages.parquet"))
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


def test_decode_measures_resumes(spark, tmp_path):
    def start(src, out, ckpt):
        return [broker.decode_measure_messages_job(spark, src, out, ckpt, file_glob=MEASURE_GLOB)]

    after, again = _restart(tmp_path, "measure_messages", "measure_messages.parquet", start, spark.read.parquet)
    whole = broker.decode_measure_messages(spark, _whole_folder(tmp_path, "measure_messages", "measure_messages.parquet"))
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


def test_comma_counts_resume(spark, tmp_path):
    def start(src, out, ckpt):
        return [broker.comma_token_counts_job(spark, src, out, ckpt, file_glob=MEASURE_GLOB)]

    after, again = _restart(
        tmp_path, "measure_messages", "measure_messages.parquet", start,
        lambda out: sinks.read_changelog_latest(spark, out, ["word"]),
    )
    whole = broker.comma_token_counts(spark, _whole_folder(tmp_path, "measure_messages", "measure_messages.parquet"))
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


def test_tagged_posts_table_resumes(spark, tmp_path):
    def start(src, out, ckpt):
        return [broker.tag_network_posts_job(spark, src, "restart_tagged", out, ckpt, file_glob=POST_GLOB)]

    after, again = _restart(tmp_path, "network_posts", "network_posts.parquet", start, spark.read.parquet)
    whole = broker.tag_network_posts(spark, _whole_folder(tmp_path, "network_posts", "network_posts.parquet"))
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


def test_broker_dedup_and_running_counts_resume(spark, tmp_path):
    def start(src, out, ckpt):
        return [
            broker.dedup_records_job(spark, src, f"{out}/dedup", f"{ckpt}/dedup", file_glob=POST_GLOB),
            broker.topic_running_counts_job(spark, src, f"{out}/counts", f"{ckpt}/counts", file_glob=POST_GLOB),
        ]

    def read(out):
        return spark.read.parquet(f"{out}/dedup").drop(sinks.BATCH_COLUMN), broker.read_topic_running_counts(spark, f"{out}/counts")

    (dedup, counts), (dedup_again, counts_again) = _restart(
        tmp_path, "network_posts", "network_posts.parquet", start, read
    )
    whole_dir = _whole_folder(tmp_path, "network_posts", "network_posts.parquet")
    assert _rows(dedup) == _rows(broker.dedup_broker_records(spark, whole_dir))
    assert _rows(counts) == _rows(broker.topic_running_counts(spark, whole_dir))
    assert _rows(dedup_again) == _rows(dedup) and _rows(counts_again) == _rows(counts)


def test_live_counts_resume_within_the_lateness_limit(spark, tmp_path):
    def start(lateness):
        return lambda src, out, ckpt: [activity.live_activity_counts_job(
            spark, src, out, ckpt, file_format="parquet", file_glob=ACTIVITY_GLOB, lateness=lateness
        )]

    def read(out):
        return activity.read_live_activity_counts(spark, out)

    after, again = _restart(tmp_path / "all", "activity_readings", "activity_readings.parquet", start("3 hours"), read)
    whole = activity.activity_window_counts(spark, tables("odd"))
    assert _rows(after) == _rows(whole) and _rows(again) == _rows(after)
    assert _rows(spark.table("global_temp.live_activity_counts")) == _rows(after)
    few, _ = _restart(tmp_path / "few", "activity_readings", "activity_readings.parquet", start("1 minute"), read)
    assert 0 < few.agg(F.sum("n_readings")).first()[0] < whole.agg(F.sum("n_readings")).first()[0]


def test_trending_hashtags_resume(spark, tmp_path):
    def start(src, out, ckpt):
        return [broker.trending_hashtags_job(spark, src, out, ckpt, file_glob=POST_GLOB)]

    after, again = _restart(tmp_path, "network_posts", "network_posts.parquet", start, lambda out: broker.read_trending_hashtags(spark, out))
    assert _rows(after) == _rows(broker.trending_hashtags(spark, tables("odd")))
    assert _rows(again) == _rows(after)
    assert _rows(spark.table("global_temp.trending_hashtags")) == _rows(after)


def test_replay_goes_on_where_it_stopped(spark, tmp_path):
    def start(src, out, ckpt):
        return [broker.replay_posts_job(spark, src, out, ckpt, file_glob=POST_GLOB, starting_offsets="earliest")]

    after, again = _restart(tmp_path, "network_posts", "network_posts.parquet", start, spark.read.parquet)
    whole = spark.read.parquet(os.path.join(tables("odd"), "network_posts.parquet")).where(F.col("topic").isin(list(broker.NETWORK_TAGS)))
    assert _rows(after) == _rows(whole)
    assert _rows(again) == _rows(after)


@pytest.mark.parametrize(
    "table, query",
    [
        ("text_lines", lines.digit_suffix_tokens),
        ("text_lines", lines.vowel_histogram),
        ("activity_readings", activity.dedup_activity_readings),
        ("activity_readings", activity.filter_activity_stream),
        ("activity_readings", activity.infer_activity_schema),
        ("measure_messages", broker.measure_messages_typed),
        ("network_posts", broker.tag_network_posts),
    ],
)
def test_stream_queries_read_tables_stored_as_folders(spark, tmp_path, table, query):
    folder_tables = str(tmp_path / "tables")
    spark.read.parquet(os.path.join(tables("odd"), f"{table}.parquet")).repartition(3).write.parquet(
        os.path.join(folder_tables, f"{table}.parquet")
    )
    assert _rows(query(spark, folder_tables)) == _rows(query(spark, tables("odd")))


def test_publish_job_sends_each_valid_record(spark, tmp_path, monkeypatch):
    # No broker here: the last step, the Kafka write, is replaced by a parquet append.
    sent = str(tmp_path / "sent")

    def to_files(rows, bootstrap_servers):
        assert bootstrap_servers == "broker:9092"
        rows.select("key", "value", "topic").write.mode("append").parquet(sent)

    monkeypatch.setattr(sinks, "publish_table", to_files)
    src, glob = stream_source(spark, tables("odd"), "measure_messages")
    query = broker.publish_measure_messages_job(
        spark, src, "broker:9092", str(tmp_path / "ckpt"), trigger="available-now", file_glob=glob
    )
    sinks.run_to_end(query)
    expected = broker.publish_measure_messages(spark, tables("odd")).select("key", "value", "topic")
    assert _rows(spark.read.parquet(sent)) == _rows(expected)
