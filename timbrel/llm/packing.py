"""Best-fit packing of documents into training sequences, with per-partition optimality checks.

Documents are split only if they exceed the sequence length (Ding et al. 2024). Pieces are hashed
into bounded partitions, each packed with best-fit decreasing and compared with a lower bound. A
partition that meets its bound is optimal and final. The others keep their full sequences and
reshuffle the rest for another round of packing and checking.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from timbrel.llm.bins import best_fit_decreasing, lower_bound
from timbrel.llm.corpus import settle, texts_by_id
from timbrel.llm.encoding import Encoder
from timbrel.llm.ragged import distinct, lengths_to_offsets, segment_ids, concat_ranges
from timbrel.session import ensure_min_partitions

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "doc_id long, piece int, length long, partition long, sequence_id long, offset long, "
    "fill long, sequences long, lower_bound long"
)


class PackingResult(NamedTuple):
    """Piece placements and their optimality certificates.

    ``certificates`` has one row per partition per ``exchange`` (0 is the initial round), with the
    number of ``pieces``, the number of ``sequences`` used and the ``lower_bound`` on that number.
    """

    placements: DataFrame
    certificates: DataFrame


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one piece
    containing only ``end_id``, and empty input yields no pieces. Null ids, duplicate ids and extra
    columns are handled as in :func:`~timbrel.llm.corpus.texts_by_id`.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, sizes in encoder.encode(batches):
            token_ids, sizes = (
                np.insert(token_ids, lengths_to_offsets(sizes)[1:], end_id),
                sizes + 1,
            )
            piece_counts = -(-sizes // capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(token_ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    return ensure_min_partitions(texts_by_id(docs)).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 32_768,
    max_exchanges: int = 4,
) -> PackingResult:
    """Pack ``pieces`` into sequences of at most ``capacity`` tokens using best-fit decreasing.

    ``pieces`` must have the unique key ``doc_id, piece`` and a ``length`` from 1 to ``capacity``.
    Other columns are preserved, and ``sequence_id`` and ``offset`` (contiguous from 0) are added or
    replaced. Ties in length are broken by key. Each task packs about ``partition_pieces`` pieces.
    Reshuffling stops when all partitions meet their lower bound, only one partition remains, or
    ``max_exchanges`` is reached.
    """
    pieces = settle(pieces.drop("sequence_id", "offset"))
    pending = pieces.select(
        "doc_id", "piece", col("length").cast("bigint").alias("length")
    )
    num_pending = pending.count()
    shuffle_keys = ["doc_id", "piece"]
    finalized, certificates = [], []
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, math.ceil(num_pending / partition_pieces))
        partition_id = pmod(xxhash64(*shuffle_keys, lit(exchange)), lit(num_partitions))
        grouped = pending.withColumn("partition", partition_id).groupBy("partition")
        packed = settle(
            grouped.applyInArrow(
                lambda table: _pack_partition(table, capacity), _PLACEMENTS_SCHEMA
            )
        )
        partition_stats = packed.groupBy("partition", "sequences", "lower_bound")
        partition_stats = partition_stats.agg(count("*").alias("pieces"))
        certificates.append(
            partition_stats.select(lit(exchange).alias("exchange"), "*")
        )

        needs_repacking = (col("sequences") > col("lower_bound")) & (
            col("fill") < capacity
        )
        pending = packed.filter(needs_repacking)
        shuffle_keys = ["sequence_id"]
        if (
            num_partitions == 1
            or exchange == max_exchanges
            or not (num_pending := pending.count())
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repacking))

    placements = reduce(DataFrame.union, finalized).select(
        "doc_id", "piece", "sequence_id", "offset"
    )
    return PackingResult(
        pieces.join(placements, ["doc_id", "piece"]),
        reduce(DataFrame.union, certificates),
    )


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition and compute its lower bound.

    Existing sequence assignments are kept unless repacking uses fewer sequences.
    """
    table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = table["length"].to_numpy()
    if not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"The length of a piece must be from 1 to {capacity}.")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in table.column_names:
        previous_ids = table["sequence_id"].to_numpy()
        sequence_ids = distinct(previous_ids)
        if bins.max() + 1 >= len(sequence_ids):
            bins = sequence_ids.searchsorted(previous_ids)
            offsets = table["offset"].to_numpy()
    else:
        sequence_ids = table["partition"][0].as_py() << 32 | np.arange(bins.max() + 1)
    return pa.table(
        {name: table[name] for name in ("doc_id", "piece", "length", "partition")}
        | {
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "fill": np.bincount(bins, lengths).astype(np.int64)[bins],
            "sequences": np.full(len(table), bins.max() + 1),
            "lower_bound": np.full(len(table), lower_bound(lengths, capacity)),
        }
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
