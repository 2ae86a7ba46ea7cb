"""Queries and stream jobs over message-broker topics.

Two feeds arrive as broker records: body measurements published as JSON on
topic ``topic`` (age ``idade``, height ``altura`` and weight ``peso``), and
social posts on topics ``twitter``, ``facebook``, ``instagram`` and
``other``. The ``*_job`` functions take a broker source - ``kafka://host:port``
for a live subscription or a folder of exported records - and output
locations. They pass further options on to ``broker_source``:
``max_per_trigger`` limits a micro-batch and ``starting_offsets`` says where a
new subscription begins; queries over the exported tables run them to the end of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.payload import json_field_types, utf8_text
from tributary.functions.text import hashtags, mentions
from tributary.functions.timing import tumbling_start, utc_text
from tributary.operators import messages, text, windows
from tributary.operators.ranking import attention_scores
from tributary.sources.schemas import BROKER_RECORD, MEASURES_AS_TEXT
from tributary.sources.streams import broker_source, replay_broker_export
from tributary.sources.tables import read_table, stream_source
from tributary.streaming import sinks
from tributary.streaming.workspace import checkpointed, run_folders, run_table_name

MEASURES = "measure_messages"
MEASURE_TOPIC = "topic"
POSTS = "network_posts"
POST_TOPICS = ("twitter", "facebook", "instagram", "other")

# Inclusive ranges of a valid body measurement: age in years, height in
# centimetres, weight in kilograms.
MEASURE_RANGES = {"idade": (10, 50), "altura": (100, 200), "peso": (30, 100)}

# Tag put before each social post, by the topic it was published on.
NETWORK_TAGS = {"twitter": "<T> ", "facebook": "<F> ", "instagram": "<I> "}

GENERATOR_SEED = 2024  # seed of the synthetic measurement generator

MEASURE_WINDOW = (30, 10)  # seconds: window size, slide
TOPIC_WINDOW = (60, 10)
HOUR = 3600
ANSWER_TIME = 600  # seconds in which a mentioned author's next post counts as an answer


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MEASURES)


def _subscribed(source: str) -> tuple[str, ...] | None:
    """The post topics for a live subscription; an export folder is read whole."""
    return POST_TOPICS if source.startswith("kafka://") else None


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTS)


# ---------------------------------------------------------------- measurements

def decode_measures(df: DataFrame) -> DataFrame:
    """partition, offset and the payload decoded into three text fields."""
    return messages.decode_json_payload(df, MEASURES_AS_TEXT, keep=("partition", "offset"))


def decode_measure_messages_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: subscribe to the measurement topic and append decoded rows to files."""
    stream = broker_source(spark, source, [MEASURE_TOPIC], file_glob, **source_options)
    return sinks.append_files(decode_measures(stream), output, checkpoint, trigger=trigger)


def decode_measure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered measurement message decoded, via the stream job."""
    out, ckpt = run_folders(spark, "decode_measure_messages")
    src, glob = stream_source(spark, tables_dir, MEASURES)
    sinks.run_to_end(decode_measure_messages_job(spark, src, out, ckpt, file_glob=glob))
    return spark.read.parquet(out)


def flatten_measure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded measurement messages with the three fields as top-level columns."""
    decoded = decode_measures(_measures(spark, tables_dir))
    return decoded.select("partition", "offset", "value.idade", "value.altura", "value.peso")


def classify_measures(df: DataFrame) -> DataFrame:
    """Distinct measurement records with ``reason`` (null when valid) and typed fields.

    Payloads are classified before repeated deliveries are dropped (copies
    classify alike). A filter on ``reason`` then applies to the dedup
    aggregate's output, which Spark cannot push below the JSON parse and
    expand into conditions that would parse each payload many times.
    """
    return messages.distinct_records(messages.classify_integer_fields(df, MEASURE_RANGES))


def typed_measures(df: DataFrame) -> DataFrame:
    """Valid measurement records as integers."""
    return (
        classify_measures(df)
        .where(F.col("reason").isNull())
        .select("partition", "offset", "timestamp", "idade", "altura", "peso")
    )


def measure_messages_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid measurement records, one per distinct message, via the validation job."""
    out, ckpt = run_folders(spark, "measure_messages_typed")
    src, glob = stream_source(spark, tables_dir, MEASURES)
    sinks.run_to_end(validate_measures_job(spark, src, out, ckpt, file_glob=glob))
    return spark.read.parquet(f"{out}/typed").drop(sinks.BATCH_COLUMN)


def quarantine_measure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid measurement records and their reasons, via the validation job."""
    out, ckpt = run_folders(spark, "quarantine_measure_messages")
    src, glob = stream_source(spark, tables_dir, MEASURES)
    sinks.run_to_end(validate_measures_job(spark, src, out, ckpt, file_glob=glob))
    return spark.read.parquet(f"{out}/quarantine").drop(sinks.BATCH_COLUMN)


def payload_profile(records: DataFrame) -> DataFrame:
    """Fields and JSON types in the payloads of broker records, with the number of records and the time they were seen in.

    Repeated deliveries count once. Payloads that are not one JSON object in UTF-8 are left out.
    """
    distinct = records.dropDuplicates(["topic", "partition", "offset"]).where(F.is_valid_utf8(F.col("value").cast("string")))
    fields = distinct.select("timestamp", F.inline(json_field_types(F.col("value").cast("string"))))
    return fields.groupBy("field", "json_type").agg(
        F.count("*").alias("n_records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def measure_payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the measurement messages carry and with which JSON types, to choose a schema and notice changes."""
    return payload_profile(_measures(spark, tables_dir))


def validate_measures_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: valid records to ``output/typed``, invalid ones to ``output/quarantine``.

    Repeated deliveries are left out, however late they are. Each micro-batch
    writes both tables into its own ``batch_id=N`` folder, replaced if the batch
    runs again, so a restart neither loses nor repeats records.
    """
    stream = broker_source(spark, source, [MEASURE_TOPIC], file_glob, **source_options)

    def write(new: DataFrame, batch_id: int) -> None:
        classified = messages.classify_integer_fields(new, MEASURE_RANGES).persist()
        try:
            for folder, kept, columns in (
                ("typed", F.col("reason").isNull(), ["partition", "offset", "timestamp", "idade", "altura", "peso"]),
                ("quarantine", F.col("reason").isNotNull(), ["partition", "offset", "reason", "value"]),
            ):
                classified.where(kept).select(*columns).write.mode("overwrite").parquet(f"{output}/{folder}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    return sinks.write_batches(stream.dropDuplicates(messages.RECORD_KEY), write, checkpoint, trigger)


def comma_token_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: running count of the comma-separated pieces of every payload."""
    stream = broker_source(spark, source, [MEASURE_TOPIC], file_glob, **source_options)
    counts = text.delimited_piece_counts(stream.select(utf8_text("value").alias("text")), "text", ",")
    return sinks.changelog_table(counts, output, checkpoint, output_mode="update", trigger=trigger)


def comma_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of comma-separated payload pieces over all deliveries."""
    out, ckpt = run_folders(spark, "comma_token_counts")
    src, glob = stream_source(spark, tables_dir, MEASURES)
    sinks.run_to_end(comma_token_counts_job(spark, src, out, ckpt, file_glob=glob))
    return sinks.read_changelog_latest(spark, out, ["word"])


def measure_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and mean age, height and weight per 30-second window every 10 seconds."""
    size, slide = MEASURE_WINDOW
    valid = typed_measures(_measures(spark, tables_dir))
    sums = windows.sliding_totals_panes(
        valid, "timestamp", [], size, slide,
        {"n_records": F.lit(1), "_idade": F.col("idade").cast("bigint"),
         "_altura": F.col("altura").cast("bigint"), "_peso": F.col("peso").cast("bigint")},
    )
    n = F.col("n_records")
    return sums.select(
        "window_end",
        n.cast("bigint").alias("n_records"),
        (F.col("_idade").cast("double") / n).alias("mean_idade"),
        (F.col("_altura").cast("double") / n).alias("mean_altura"),
        (F.col("_peso").cast("double") / n).alias("mean_peso"),
    )


def measure_kmeans(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster valid measurement records by age, height and weight (k-means).

    Features are standardised so that each measure weighs the same. Returns
    each record's partition, offset, measures and ``cluster``.
    """
    from tributary.operators.learning import kmeans_clusters

    valid = typed_measures(_measures(spark, tables_dir))
    return kmeans_clusters(valid, ["idade", "altura", "peso"], k=k, seed=seed).select(
        "partition", "offset", "idade", "altura", "peso", "cluster"
    )


def measure_cluster_centres(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Centres of k clusters of the valid measurement records, in their own units, with their record counts.

    A measure's valid range has length 1. Records are counted per distinct
    measurement first; the valid ranges allow fewer than 300,000 of those.
    """
    from tributary.operators.learning import kmeans_centres

    points = typed_measures(_measures(spark, tables_dir)).groupBy(*MEASURE_RANGES).agg(F.count(F.lit(1)).alias("n_records"))
    return kmeans_centres(points, {name: high - low for name, (low, high) in MEASURE_RANGES.items()}, "n_records", k, seed)


def publish_measure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid measurement records encoded back into messages for the measurement topic.

    Each distinct valid record becomes a broker row with a null key and its
    age, height and weight as a compact JSON object in UTF-8, alongside the
    partition and offset it came from. Decoding the payloads gives the records
    back.
    """
    valid = typed_measures(_measures(spark, tables_dir))
    return messages.broker_rows(valid, MEASURE_TOPIC, list(MEASURE_RANGES), keep=("partition", "offset"))


def generate_measure_messages(spark: SparkSession, tables_dir: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """A synthetic measurement message for every message slot delivered on the topic.

    For each distinct (partition, offset) of the measurement records, an age,
    height and weight are drawn uniformly from their valid ranges, from the
    seed and the slot only, and encoded as the producer publishes them.
    Returns the slot, the drawn values and the broker row (key, value, topic).
    """
    slots = _measures(spark, tables_dir).select("partition", "offset").distinct()
    records = messages.generate_records(slots, ["partition", "offset"], MEASURE_RANGES, seed)
    return messages.broker_rows(records, MEASURE_TOPIC, list(MEASURE_RANGES), keep=("partition", "offset", *MEASURE_RANGES))


def endless_measurements_job(
    spark: SparkSession, target: str, checkpoint: str, rows_per_batch: int = 1000,
    trigger: str | None = "5 seconds", seed: int = GENERATOR_SEED,
) -> StreamingQuery:
    """Stream job: keep producing random measurements, ``rows_per_batch`` every time it is triggered.

    ``target`` is ``kafka://host:port`` or a folder. Messages are numbered, and a message's
    values follow from the seed and its number alone. The checkpoint knows the
    last number, so a restart goes on after it and repeats no message.
    """
    numbers = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    records = messages.generate_records(numbers.select(F.col("value").alias("number")), ["number"], MEASURE_RANGES, seed)
    rows = messages.broker_rows(records, MEASURE_TOPIC, list(MEASURE_RANGES), keep=("number", *MEASURE_RANGES))
    if target.startswith("kafka://"):
        return sinks.publish_stream(rows, target[len("kafka://"):], checkpoint, trigger)
    return sinks.append_files(rows, target, checkpoint, trigger=trigger)


def endless_measurement_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of random measurements after two runs of its job, each as long as the topic's deliveries so far."""
    delivered = _measures(spark, tables_dir).select("partition", "offset").distinct().count()
    out, ckpt = run_folders(spark, "endless_measurement_feed")
    for _ in range(2):
        sinks.run_to_end(endless_measurements_job(spark, out, ckpt, max(delivered, 1), trigger="available-now"))
    return spark.read.parquet(out)


def publish_measure_messages_job(
    spark: SparkSession, source: str, bootstrap_servers: str, checkpoint: str,
    trigger: str | None = None, file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: re-publish each distinct valid measurement record to the measurement topic.

    Each micro-batch is classified, kept in executor memory, and its valid
    records are written to the topic; a batch that runs again after a
    failure is published again (the topic is at-least-once).
    """
    stream = broker_source(spark, source, [MEASURE_TOPIC], file_glob, **source_options)

    def publish(new: DataFrame, batch_id: int) -> None:
        classified = messages.classify_integer_fields(new, MEASURE_RANGES).persist()
        try:
            valid = classified.where(F.col("reason").isNull())
            sinks.publish_table(messages.broker_rows(valid, MEASURE_TOPIC, list(MEASURE_RANGES)), bootstrap_servers)
        finally:
            classified.unpersist()

    return sinks.write_batches(stream.dropDuplicates(messages.RECORD_KEY), publish, checkpoint, trigger)


# ---------------------------------------------------------------- social posts

def posts_table_rows(df: DataFrame, session_time_zone: str) -> DataFrame:
    """topic, payload text and broker time as UTC text, for the subscribed topics."""
    return df.where(F.col("topic").isin(list(NETWORK_TAGS))).select(
        "topic", utf8_text("value").alias("value"), utc_text("timestamp", session_time_zone).alias("timestamp")
    )


def network_posts_table_job(
    spark: SparkSession, source: str, table: str, table_path: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: the raw subscription rows in a named table queryable while it runs."""
    stream = broker_source(spark, source, list(NETWORK_TAGS), file_glob, **source_options)
    rows = posts_table_rows(stream, spark.conf.get("spark.sql.session.timeZone"))
    return sinks.named_table(rows, table, table_path, checkpoint, trigger=trigger)


def network_posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscription table of the tagging job over the exported posts."""
    out, ckpt = run_folders(spark, "network_posts_table")
    table = run_table_name("network_posts")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(network_posts_table_job(spark, src, table, out, ckpt, file_glob=glob))
    return spark.table(table)


def tag_posts(df: DataFrame) -> DataFrame:
    """topic, partition, offset and the tagged message of each social post."""
    return messages.tag_by_topic(df, NETWORK_TAGS).select("topic", "partition", "offset", "message")


def tag_network_posts_job(
    spark: SparkSession, source: str, table: str, table_path: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: subscribe to the three networks and keep tagged posts in a named table."""
    stream = broker_source(spark, source, list(NETWORK_TAGS), file_glob, **source_options)
    return sinks.named_table(tag_posts(stream), table, table_path, checkpoint, trigger=trigger)


def tag_network_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged posts of the three networks, via the tagging stream job."""
    out, ckpt = run_folders(spark, "tag_network_posts")
    table = run_table_name("tagged_posts")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(tag_network_posts_job(spark, src, table, out, ckpt, file_glob=glob))
    return spark.table(table)


def dedup_records_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: append each broker record once, however often it is delivered.

    Records are told apart by topic, partition and offset; a delivery is
    compared with all records before it, however late it is.
    """
    stream = broker_source(spark, source, _subscribed(source), file_glob, **source_options)
    return sinks.append_once(stream, messages.RECORD_KEY, output, checkpoint, trigger)


def dedup_broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social post records once each, via the dedup stream job."""
    out, ckpt = run_folders(spark, "dedup_broker_records")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(dedup_records_job(spark, src, out, ckpt, file_glob=glob))
    return spark.read.parquet(out).drop(sinks.BATCH_COLUMN)


def topic_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records and null payloads per topic, 60-second windows every 10 seconds."""
    size, slide = TOPIC_WINDOW
    posts = _posts(spark, tables_dir)
    distinct = posts.select(*messages.RECORD_KEY, "timestamp", F.col("value").isNull().alias("is_null")).distinct()
    sums = windows.sliding_totals_panes(
        distinct, "timestamp", ["topic"], size, slide,
        {"n": F.lit(1), "n_null_values": F.col("is_null").cast("int")},
    )
    return sums.select("window_end", "topic", F.col("n").cast("bigint"), F.col("n_null_values").cast("bigint"))


def topic_running_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, **source_options,
) -> StreamingQuery:
    """Stream job: running deliveries, distinct records and payload bytes per topic.

    Each micro-batch writes what it adds to the totals into its own
    ``batch_id=N`` folder; ``read_topic_running_counts`` adds them up.
    """
    stream = broker_source(spark, source, _subscribed(source), file_glob, **source_options)
    counted = lambda rows, deliveries, records, size: rows.select("topic", *(F.lit(n).cast("bigint").alias(c) for n, c in ((deliveries, "n_deliveries"), (records, "n_records"))), size.alias("payload_bytes"))
    slim = stream.select(*messages.RECORD_KEY, messages.payload_bytes().cast("bigint").alias("bytes"))
    deliveries = counted(slim, 1, 0, F.lit(0).cast("bigint"))
    records = counted(slim.dropDuplicates(messages.RECORD_KEY), 0, 1, F.col("bytes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _topic_sums(batch).write.mode("overwrite").parquet(f"{output}/{sinks.BATCH_COLUMN}={batch_id}")

    return sinks.write_batches(deliveries.union(records), write, checkpoint, trigger)


def _topic_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n_deliveries", "n_records", "payload_bytes")))


def read_topic_running_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current per-topic totals of ``topic_running_counts_job``."""
    return _topic_sums(spark.read.parquet(output))


def topic_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: deliveries, distinct records and their payload bytes, via the stream job."""
    out, ckpt = run_folders(spark, "topic_running_counts")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(topic_running_counts_job(spark, src, out, ckpt, file_glob=glob))
    return read_topic_running_counts(spark, out)


def post_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per topic over the distinct social posts."""
    # Copies are equal in every column, so whole rows can be hashed; keeping the first payload per key would sort them.
    distinct = _posts(spark, tables_dir).where(F.col("value").isNotNull()).select(*messages.RECORD_KEY, "value").distinct()
    return messages.payload_words(distinct).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))


def trending_hashtags_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, view: str = "trending_hashtags", **source_options,
) -> StreamingQuery:
    """Stream job: keep the most used hashtags of each social network and hour.

    Each micro-batch adds the hashtags of its new posts, late ones included,
    in its own ``batch_id=N`` folder. While the job runs, the session's queries
    find the ranking in ``global_temp.<view>``; ``read_trending_hashtags``
    reads it anywhere.
    """
    stream = broker_source(spark, source, list(NETWORK_TAGS), file_glob, **source_options)

    def write(new: DataFrame, batch_id: int) -> None:
        tags = new.select(tumbling_start("timestamp", HOUR).alias("window_start"), "topic", F.explode(hashtags(utf8_text("value"))).alias("hashtag"))
        counts = tags.groupBy("window_start", "topic", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
        counts.write.mode("overwrite").parquet(f"{output}/{sinks.BATCH_COLUMN}={batch_id}")
        read_trending_hashtags(new.sparkSession, output).createOrReplaceGlobalTempView(view)

    return sinks.write_batches(stream.dropDuplicates(messages.RECORD_KEY), write, checkpoint, trigger)


def read_trending_hashtags(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags in most posts per hour and topic, from the output of ``trending_hashtags_job``."""
    totals = spark.read.parquet(output).groupBy("window_start", "topic", "hashtag").agg(F.sum("n_posts").alias("n_posts"))
    ranked = totals.withColumn("position", F.row_number().over(Window.partitionBy("window_start", "topic").orderBy(F.desc("n_posts"), "hashtag")))
    return ranked.where(F.col("position") <= k).select("window_start", "topic", "position", "hashtag", "n_posts")


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each social network in every hour, via the stream job."""
    out, ckpt = run_folders(spark, "trending_hashtags")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(trending_hashtags_job(spark, src, out, ckpt, file_glob=glob))
    return read_trending_hashtags(spark, out)


def mention_responses_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None, view: str = "mention_responses", **source_options,
) -> StreamingQuery:
    """Stream job: keep every mention of an author on the social networks and when that author next posted.

    Each micro-batch writes the mentions in its new posts and who posted when.
    They are matched when they are read, so late posts count at their own
    time. The session's queries find the result in ``global_temp.<view>`` while the job runs;
    ``read_mention_responses`` reads it anywhere.
    """
    posts = broker_source(spark, source, list(NETWORK_TAGS), file_glob, **source_options).dropDuplicates(messages.RECORD_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sinks.BATCH_COLUMN}={batch_id}"
        found = batch.select(*messages.RECORD_KEY, F.explode(mentions(utf8_text("value"))).alias("handle"), F.col("timestamp").alias("mentioned_at"))
        found.write.mode("overwrite").parquet(f"{output}/mentions/{folder}")
        authors = batch.where("key IS NOT NULL").select(F.lower(utf8_text("key")).alias("author"), F.col("timestamp").alias("posted_at"))
        authors.write.mode("overwrite").parquet(f"{output}/posts/{folder}")
        read_mention_responses(batch.sparkSession, output).createOrReplaceGlobalTempView(view)

    return sinks.write_batches(posts, write, checkpoint, trigger)


def read_mention_responses(spark: SparkSession, output: str) -> DataFrame:
    """Mentions so far with the first answer to each, from the output of ``mention_responses_job``."""
    found, posts = (spark.read.parquet(f"{output}/{name}").drop(sinks.BATCH_COLUMN) for name in ("mentions", "posts"))
    return messages.first_answers(found, posts, ANSWER_TIME)


def mention_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention of an author on three social networks and when that author next posted, via the stream job."""
    out, ckpt = run_folders(spark, "mention_responses")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(mention_responses_job(spark, src, out, ckpt, file_glob=glob))
    return read_mention_responses(spark, out)


def rank_authors(posts: DataFrame) -> DataFrame:
    """``(author, n_mentions, score)`` of everyone who posts or is mentioned in ``posts``, a table of broker records.

    A mention weighs more when it comes from an author who gets much attention
    and mentions few others. Mentions of oneself and by unknown authors don't count.
    """
    distinct = posts.where(F.col("topic").isin(*NETWORK_TAGS)).dropDuplicates(messages.RECORD_KEY)
    said = checkpointed(distinct.select(F.lower(utf8_text("key")).alias("source"), mentions(utf8_text("value")).alias("handles")))
    found = said.select("source", F.explode("handles").alias("target"))
    nodes = said.select(F.col("source").alias("node")).unionAll(found.select("target")).where("node IS NOT NULL").distinct()
    links = checkpointed(found.where("source != target").groupBy("source", "target").agg(F.count("*").alias("weight")))
    mentioned = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("n_mentions"))
    ranked = attention_scores(nodes, links).join(mentioned, "node", "left")
    return ranked.select(F.col("node").alias("author"), F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"), "score")


def author_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors of the social networks by the attention that mentions give them."""
    return rank_authors(_posts(spark, tables_dir))


def replay_posts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_glob: str | None = None,
    topics: Sequence[str] = tuple(NETWORK_TAGS), starting_offsets: str = "latest", max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream job: append the records of ``topics`` from a chosen starting point on, every delivery of them.

    ``starting_offsets`` is ``latest``, ``earliest``, a time such as
    ``2024-05-06T10:00:00Z``, or offsets as JSON, ``{"topic": {"0": 23}}``. It
    counts at the first start only: a restart goes on where the job stopped.
    """
    if source.startswith("kafka://"):
        stream = broker_source(spark, source, topics, max_per_trigger=max_per_trigger, starting_offsets=starting_offsets)
    else:
        stream = replay_broker_export(spark, source, topics, starting_offsets, f"{checkpoint.rstrip('/')}-start", file_glob, max_per_trigger)
    return sinks.append_files(stream, output, checkpoint, trigger=trigger)


def replay_posts_from_time(spark: SparkSession, tables_dir: str, start: str = "2024-05-06T10:00:00Z") -> DataFrame:
    """Social posts of three networks read again from a point in time on, via the stream job."""
    out, ckpt = run_folders(spark, "replay_posts_from_time")
    src, glob = stream_source(spark, tables_dir, POSTS)
    sinks.run_to_end(replay_posts_job(spark, src, out, ckpt, file_glob=glob, starting_offsets=start))
    return spark.read.schema(BROKER_RECORD).parquet(out)


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges, distinct records, deliveries and gaps per topic partition of both feeds."""
    cols = ["topic", "partition", "offset"]
    both = _posts(spark, tables_dir).select(*cols).unionByName(_measures(spark, tables_dir).select(*cols))
    return messages.offset_ranges(both)
