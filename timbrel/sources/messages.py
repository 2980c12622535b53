"""Read raw messages from the activity topic and parse them into play events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, translate, when

from timbrel.functions.columns import with_pushdown_barrier
from timbrel.functions.strict_json import is_single_json_object, parse_object

# A bigint field is parsed as null unless its value is a JSON integer that fits in 64 bits.
PAYLOAD_SCHEMA = "event_id bigint, ts string, user_id bigint, track_id bigint"
# An ISO 8601 instant: date, time with seconds and optional fraction, then Z or an offset.
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.,]\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_PARTITION_BITS = 16


def stream_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
    } | options
    return from_topic_records(
        spark.readStream.load(format="kafka", subscribe=topic, **kafka_options)
    )


def from_topic_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose ids increase with the offset in each partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into play columns, with a rejection ``reason`` for invalid messages."""
    parsed = when(
        is_single_json_object("payload"), parse_object("payload", PAYLOAD_SCHEMA)
    )
    parsed_ts = translate("play.ts", ",", ".").try_cast("timestamp")
    ts = when(col("play.ts").rlike(_TIMESTAMP_PATTERN), parsed_ts).alias("ts")
    plays = messages.withColumn("play", with_pushdown_barrier(parsed)).select(
        "*", "play.event_id", ts, "play.user_id", "play.track_id"
    )
    reason = when(col("play").isNull(), "not_json_object")
    for required_column in ("event_id", "track_id", "ts"):
        reason = reason.when(col(required_column).isNull(), f"bad_{required_column}")
    return plays.withColumn("reason", reason).drop("play")
