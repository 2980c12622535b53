"""Track each user's latest plays in streaming state and derive suggestions from them.

State stores plays rather than vectors, so new embeddings do not invalidate a checkpoint.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from timbrel.operators.listening import (
    HISTORY_LENGTH,
    filter_complete_plays,
    suggest_from_histories,
)
from timbrel.operators.search import NEIGHBOURS
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming.runtime import start, upsert_to

# Users whose ids differ only in these low-order bits share a state row of bounded size, which
# amortizes the Python call overhead. Changing this invalidates checkpoints.
_BLOCK_BITS = 5
# Plays are serialized as flat arrays of (user_id, ts in microseconds, event_id, track_id).
_NUM_FIELDS = 4


def stream_history_updates(plays: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Emit a user's latest ``length`` plays, newest first, whenever their history changes.

    Selecting the latest plays is idempotent and order-independent, so duplicate and late events
    need no extra state. It also lets each task trim its rows before the shuffle, which prevents
    skew from high-volume shared accounts.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _top_n_per_listener(
                np.column_stack([column.to_numpy() for column in batch.columns]), length
            )
            block_ids, offsets = np.unique(rows[:, 0] >> _BLOCK_BITS, return_index=True)
            packed = [part.tobytes() for part in np.split(rows, offsets[1:])]
            yield pa.record_batch({"block": block_ids, "packed": packed})

    def update_state(
        _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = latest = _deserialize_plays(state.get if state.exists else [])
        for batch in batches:
            latest = _top_n_per_listener(
                np.vstack([latest, _deserialize_plays(batch["packed"])]), length
            )
        changed_users = np.unique(latest[~np.isin(latest[:, 2], previous[:, 2]), 0])
        if len(changed_users):
            state.update((latest.tobytes(),))
            histories = [
                latest[latest[:, 0] == user_id][::-1].ravel()
                for user_id in changed_users
            ]
            yield pd.DataFrame({"user_id": changed_users, "flat": histories})

    events = filter_complete_plays(plays).select(
        "user_id", unix_micros("ts"), "event_id", "track_id"
    )
    blocks = events.mapInArrow(pre_aggregate, "block bigint, packed binary").groupBy(
        "block"
    )
    changes = blocks.applyInPandasWithState(
        update_state,
        outputStructType="user_id bigint, flat array<bigint>",
        stateStructType="packed binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    unpack_sql = f"""transform(sequence(0, size(flat) - 1, {_NUM_FIELDS}), i -> named_struct(
        'event_id', flat[i + 2], 'ts', timestamp_micros(flat[i + 1]), 'track_id', flat[i + 3]))"""
    return changes.select("user_id", expr(unpack_sql).alias("plays"))


def keep_histories(
    plays: DataFrame,
    target: str,
    length: int = HISTORY_LENGTH,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the latest plays into the ``histories`` table, with one row per user."""
    table = VersionedTable(plays.sparkSession, target, "histories")
    return [
        upsert_to(stream_history_updates(plays, length), table, ["user_id"], interval)
    ]


def keep_personal_suggestions(
    plays: DataFrame,
    tracks: DataFrame,
    target: str,
    k: int = NEIGHBOURS,
    length: int = HISTORY_LENGTH,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Update ``histories`` and ``personal_suggestions`` only for users whose history changed."""
    histories_table = VersionedTable(plays.sparkSession, target, "histories")
    suggestions_table = VersionedTable(
        plays.sparkSession, target, "personal_suggestions"
    )

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        histories_table.upsert(changes, ["user_id"])
        suggestions = suggest_from_histories(
            histories_table.last_written(), tracks, k, length
        )
        suggestions_table.upsert(suggestions, ["user_id"], batch_id=batch_id)

    return [
        start(
            stream_history_updates(plays, length),
            suggestions_table,
            write_batch,
            interval,
        )
    ]


def _deserialize_plays(chunks: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), np.int64).reshape(-1, _NUM_FIELDS)


def _top_n_per_listener(rows: np.ndarray, length: int) -> np.ndarray:
    """Sort rows lexicographically, deduplicate and keep the last ``length`` per user (column 0)."""
    rows = rows[np.lexsort(rows.T[::-1])]
    rows = rows[np.append((rows[1:] != rows[:-1]).any(axis=1), True)]
    stale_indices = np.flatnonzero(rows[:-length, 0] == rows[length:, 0])
    return np.delete(rows, stale_indices, axis=0)
