"""Streaming jobs that ingest and aggregate play events.

As in the other streaming modules, each job starts its queries and returns them for use with
:func:`timbrel.streaming.runtime.await_queries`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from timbrel.sources.messages import parse_messages
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming.runtime import (
    append_to,
    running_extreme_by_key,
    deduplicate_stream,
    upsert_to,
)

_MICROS_PER_HOUR = 3_600_000_000


def deduplicate_valid_plays(messages: DataFrame) -> DataFrame:
    """Deduplicate valid plays by ``event_id``, re-emitting only for a lower ``message_id``."""
    valid = _repartition_and_parse(messages).filter(col("reason").isNull())
    return running_extreme_by_key(
        valid, "event_id", F.min, "message_id", "ts", "user_id", "track_id"
    )


def quarantine_messages(
    messages: DataFrame, target: str, interval: str | None
) -> StreamingQuery:
    """Append invalid messages and their rejection reasons to ``quarantined_messages``."""
    invalid = _repartition_and_parse(messages).filter(col("reason").isNotNull())
    table = VersionedTable(messages.sparkSession, target, "quarantined_messages")
    return append_to(invalid.select(*messages.columns, "reason"), table, interval)


def clean_plays(
    messages: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert one row per event into ``plays`` and quarantine invalid activity messages."""
    table = VersionedTable(messages.sparkSession, target, "plays")
    return [
        upsert_to(deduplicate_valid_plays(messages), table, ["event_id"], interval),
        quarantine_messages(messages, target, interval),
    ]


def count_plays(
    plays: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``play_counts`` with the count and first and last play times per user and track."""
    key = ["user_id", "track_id"]
    deduplicated = deduplicate_stream(
        plays.select("event_id", "ts", *key).dropna(subset=key), "event_id"
    )
    counts = deduplicated.groupBy(*key).agg(
        count("*").alias("n_plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    table = VersionedTable(plays.sparkSession, target, "play_counts")
    return [upsert_to(counts, table, key, interval)]


def monitor_delivery(
    plays: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``delivery_report`` with row counts and data quality metrics per UTC arrival hour."""
    received_micros = unix_micros("received_at")
    delay_micros = received_micros - unix_micros("ts")
    hour = timestamp_micros(
        received_micros - pmod(received_micros, lit(_MICROS_PER_HOUR))
    )
    conditions = {
        "n_plays": lit(True),
        "n_late": delay_micros > _MICROS_PER_HOUR,
        "n_ahead": delay_micros < 0,
        "n_incomplete": col("ts").isNull() | col("track_id").isNull(),
        "n_anonymous": col("user_id").isNull(),
    }
    deliveries = plays.select(hour.alias("hour_start"), lit(True).alias("n_rows"))
    event_flags = deduplicate_stream(plays, "event_id").select(
        hour.alias("hour_start"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    report = (
        deliveries.unionByName(event_flags, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*(count_if(name).alias(name) for name in ("n_rows", *conditions)))
    )
    table = VersionedTable(plays.sparkSession, target, "delivery_report")
    return [upsert_to(report, table, ["hour_start"], interval)]


def _repartition_and_parse(messages: DataFrame) -> DataFrame:
    """Rebalance skewed source partitions, then parse; parsing costs far more than the shuffle."""
    return parse_messages(messages.repartition("message_id"))
