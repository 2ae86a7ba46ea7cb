"""Declared schemas of the inputs the jobs receive.

Streams and report jobs read with these schemas instead of inferring one,
which saves a pass over the data and keeps a stream's schema fixed.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Public investment records: year label as text, municipality code, amount.
INVESTMENTS = StructType(
    [
        StructField("ano", StringType()),
        StructField("municipio_ibge", LongType()),
        StructField("valor", DoubleType()),
    ]
)

# One line of a text feed and the time it arrived.
LINES = StructType([StructField("value", StringType()), StructField("ts", TimestampType())])

# Phone accelerometer readings of the activity-recognition file drop.
ACTIVITY = StructType(
    [
        StructField("Arrival_Time", LongType()),
        StructField("Creation_Time", LongType()),
        StructField("Device", StringType()),
        StructField("Index", LongType()),
        StructField("Model", StringType()),
        StructField("User", StringType()),
        StructField("gt", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("z", DoubleType()),
    ]
)

# A message-broker record as Spark's Kafka source delivers it.
BROKER_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Body measurements as text fields, the way the consumer decodes them.
MEASURES_AS_TEXT = StructType(
    [
        StructField("idade", StringType()),
        StructField("altura", StringType()),
        StructField("peso", StringType()),
    ]
)
