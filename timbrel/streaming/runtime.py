"""Shared streaming utilities: query startup, exactly-once sinks and stateful operators.

No stream uses a watermark, because late and duplicate rows must be handled the same way however
late they arrive. State is therefore stored off-heap in RocksDB unless the session overrides it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from timbrel.session import default_settings, is_local
from timbrel.sources.versioned import VersionedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, batch_id)`` for each uncommitted micro-batch.

    ``write_batch`` must finish by committing to ``table`` with ``batch_id`` in its ``facts``.
    The checkpoint is stored in the table's folder to keep the two together. Without a trigger
    ``interval``, such as ``"10 seconds"``, the query processes all available data and stops.
    """

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch.write.save(format="noop", mode="append")
        else:
            write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_if_uncommitted)
        .trigger(**trigger)
    )
    with default_settings(
        stream.sparkSession, _get_state_defaults(stream.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{table.path}/_checkpoint")


def append_to(
    stream: DataFrame, table: VersionedTable, interval: str | None
) -> StreamingQuery:
    """Append every row of ``stream`` to ``table`` exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id=batch_id)

    return start(stream, table, write_batch, interval)


def upsert_to(
    stream: DataFrame, table: VersionedTable, key: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Upsert ``stream`` into ``table``, keeping the latest row emitted for each ``key``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, key, batch_id=batch_id)

    return start(stream, table, write_batch, interval)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this micro-batch has already been committed to ``table``."""
    return table.facts().get("batch_id", -1) >= batch_id


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a micro-batch for multiple actions; lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def running_extreme_by_key(
    stream: DataFrame, key: str, agg_func: Callable[[Column], Column], *columns: str
) -> DataFrame:
    """Emit the running minimum or maximum row for each ``key`` whenever it changes.

    Rows are compared by ``columns``, in order, and ``agg_func`` is ``F.min`` or ``F.max``.
    Partial aggregation means that even a hot key shuffles only one row per task.
    """
    # current_timestamp() is constant within a micro-batch, even on replay, so it identifies the batch.
    row = struct(*columns, current_timestamp().alias("seen"))
    timestamped = stream.select(key, row.alias("row"))
    extremes = (
        timestamped.groupBy(key)
        .agg(agg_func(col("row")).alias("row"))
        .select(key, "row.*")
    )
    return extremes.filter(col("seen") == current_timestamp()).drop("seen")


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    Spark's streaming deduplication has no map-side step, so each Arrow batch is deduplicated
    before the shuffle. Otherwise a single task would receive every duplicate of a hot key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = keys.group_by(list(key), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def _get_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults, needed only at startup, when a query copies its config."""
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
