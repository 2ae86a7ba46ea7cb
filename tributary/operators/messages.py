"""Operators over message-broker records (key, value, topic, partition, offset, ...).

Records may be delivered more than once; a record's identity is its topic,
partition and offset, and every delivery of it is an identical row. Payloads
are bytes; they are decoded as UTF-8 with invalid sequences replaced, and
JSON payloads are checked with Spark's VARIANT parser, all on the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributary.functions.payload import byte_length, json_payload, number_as_written, parse_json_object, utf8_text, variant_field_kind
from tributary.functions.seeded import uniform_integer

RECORD_KEY = ("topic", "partition", "offset")


def distinct_records(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record identity; repeated deliveries are identical rows."""
    return df.dropDuplicates(list(key))


def decode_json_payload(df: DataFrame, schema: StructType, payload: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The payload parsed as one JSON object into ``schema``, in column ``value``.

    A null or empty payload gives null. A payload that is one JSON object,
    white space around it allowed, gives its fields; with string fields a
    number or boolean keeps its literal text, and a missing field or JSON null
    gives null. Anything else (truncated JSON, a byte-order mark, an array,
    ``null``, plain text) gives a struct of nulls.
    """
    text = utf8_text(payload)
    empty = F.col(payload).isNull() | (F.octet_length(F.col(payload)) == 0)
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    parsed = df.select(*keep, empty.alias("_empty"), text.alias("_text"), parse_json_object(text).isNotNull().alias("_ok"), F.from_json(text, schema).alias("_fields"))
    fields = [
        (number_as_written("_text", f.name, F.col("_fields")[f.name]) if isinstance(f.dataType, StringType) else F.col("_fields")[f.name]).alias(f.name)
        for f in schema.fields
    ]
    decoded = F.when(F.col("_empty"), F.lit(None).cast(schema)).when(F.col("_ok"), F.struct(*fields)).otherwise(nulls)
    return parsed.select(*keep, decoded.alias("value"))


def _is_integer_kind(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "INT") | (kind == "SMALLINT") | (kind == "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def classify_integer_fields(
    df: DataFrame,
    ranges: Mapping[str, tuple[int, int]],
    payload: str = "value",
) -> DataFrame:
    """Add ``reason`` (null when valid) and one integer column per field of ``ranges``.

    A payload is valid when it is one JSON object whose named fields (exact
    names) are all JSON integers within their inclusive ranges; other fields
    are allowed. Otherwise ``reason`` is the first of ``empty``,
    ``not_object``, ``missing_field``, ``not_integer`` and ``out_of_range``
    that applies, and the integer columns are null.

    The payload is parsed once into a VARIANT column; field types and values
    are read from it in a second projection, which Spark keeps apart because
    the parse is too costly to repeat per use. Filter the result on
    ``reason`` only past an aggregate, a persisted batch or a written table:
    a filter placed straight on it is pushed below the parse, and its
    conditional branches then repeat the parse for every use.
    """
    # The parsed value no longer tells 94.0 from 94, so the written text decides.
    texts = F.from_json(utf8_text(payload), StructType([StructField(name, StringType()) for name in ranges]))
    parsed = df.withColumn("_obj", parse_json_object(utf8_text(payload))).withColumn("_texts", texts)
    probes = []
    for name in ranges:
        probes.append(variant_field_kind(F.col("_obj"), name).alias("_kind_" + name))
        probes.append(F.try_variant_get(F.col("_obj"), "$." + name, "bigint").alias("_int_" + name))
    probed = parsed.select("*", *probes)

    missing = not_integer = out_of_range = F.lit(False)
    for name, (lo, hi) in ranges.items():
        kind, value = F.col("_kind_" + name), F.col("_int_" + name)
        missing = missing | kind.isNull() | (kind == "VOID")
        not_integer = not_integer | ~_is_integer_kind(kind) | ~F.coalesce(F.col("_texts")[name].rlike(r"^-?[0-9]+$"), F.lit(False))
        out_of_range = out_of_range | value.isNull() | (value < lo) | (value > hi)
    reason = (
        F.when(F.col(payload).isNull() | (F.octet_length(F.col(payload)) == 0), F.lit("empty"))
        .when(F.col("_obj").isNull(), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(not_integer, F.lit("not_integer"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    out = probed.withColumn("reason", reason)
    typed = [F.when(F.col("reason").isNull(), F.col("_int_" + name).cast("int")).alias(name) for name in ranges]
    return out.select(*[c for c in df.columns if c not in ranges], "reason", *typed)


def tag_by_topic(
    df: DataFrame,
    tags: Mapping[str, str],
    payload: str = "value",
    topic: str = "topic",
    name: str = "message",
) -> DataFrame:
    """Keep records of the tagged topics and prefix each decoded payload with its tag.

    Topics are matched exactly. A null payload gives a null message and an
    empty payload the tag alone.
    """
    tag = None
    for t, prefix in tags.items():
        tag = F.when(F.col(topic) == t, F.lit(prefix)) if tag is None else tag.when(F.col(topic) == t, F.lit(prefix))
    return df.where(F.col(topic).isin(list(tags))).withColumn(name, F.concat(tag, utf8_text(payload)))


def payload_words(df: DataFrame, payload: str = "value", keep: Sequence[str] = ("topic",)) -> DataFrame:
    """One row per non-empty space-separated word of the decoded payload."""
    words = F.explode(F.split(utf8_text(payload), " ", -1)).alias("word")
    return df.select(*keep, words).where(F.col("word") != "")


def offset_ranges(df: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, deliveries and gaps."""
    return (
        df.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_distinct("offset").alias("n_records"),
            F.count(F.lit(1)).alias("n_deliveries"),
        )
        .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
    )


def payload_bytes(payload: str = "value") -> Column:
    """Payload size in bytes, 0 for a null payload."""
    return byte_length(payload)


def generate_records(
    ids: DataFrame,
    id_columns: Sequence[str],
    ranges: Mapping[str, tuple[int, int]],
    seed: int | str,
) -> DataFrame:
    """One record per row of ``ids``: the id columns and a uniform integer per field.

    Each field of ``ranges`` is drawn from its inclusive range, independently
    of the others, from the seed and the row's id columns only (see
    ``tributary.functions.seeded``), so the rows are the same however the ids
    are partitioned or retried.
    """
    row_id = F.concat_ws("/", *[F.col(c).cast("string") for c in id_columns])
    fields = [uniform_integer(seed, name, row_id, lo, hi).alias(name) for name, (lo, hi) in ranges.items()]
    return ids.select(*id_columns, *fields)


def broker_rows(df: DataFrame, topic: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows in the shape Spark's Kafka sink writes: null ``key``, JSON ``value``, ``topic``.

    ``value`` is the named fields as a JSON object in UTF-8; ``keep`` columns
    are passed in front (drop them before writing to a topic).
    """
    return df.select(
        *keep,
        F.lit(None).cast("binary").alias("key"),
        json_payload(*fields).alias("value"),
        F.lit(topic).alias("topic"),
    )


def first_answers(mentions: DataFrame, posts: DataFrame, seconds: int) -> DataFrame:
    """``mentions(handle, mentioned_at, ...)`` with ``answered_at``: when that author first posted after it, within ``seconds``.

    ``posts`` has ``author`` and ``posted_at``. Time is cut into stretches of ``seconds``, and a post also
    stands in the stretch before its own. So an answer is always in the
    mention's stretch, and a busy author's posts are spread over many tasks.
    """
    stretch = lambda at: F.floor(F.unix_micros(at) / (seconds * 1_000_000))
    own = stretch("posted_at")
    answers = posts.where("author IS NOT NULL").select("author", "posted_at").distinct().select(
        F.col("author").alias("handle"), F.explode(F.array(own, own - 1)).alias("stretch"), F.col("posted_at").alias("at"), "posted_at", F.lit(None).alias("mention")
    )
    asked = mentions.select("handle", stretch("mentioned_at").alias("stretch"), F.col("mentioned_at").alias("at"), F.lit(None).cast("timestamp").alias("posted_at"), F.struct(*mentions.columns).alias("mention"))
    # Backwards in time, mentions before posts of the same moment: the last post seen is the next one.
    back = Window.partitionBy("handle", "stretch").orderBy(F.desc("at"), F.col("posted_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(answers).withColumn("answer", F.last("posted_at", ignorenulls=True).over(back)).where("mention IS NOT NULL")
    in_time = F.unix_micros("answer") - F.unix_micros("mention.mentioned_at") <= seconds * 1_000_000
    return found.select("mention.*", F.when(in_time, F.col("answer")).alias("answered_at"))
