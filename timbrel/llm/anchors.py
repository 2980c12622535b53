"""Select a sparse set of anchors by winnowing (Schleimer, Wilkerson and Aiken 2003).

A window's anchor is its minimum-hash n-gram, with ties going to the leftmost. The choice depends
only on the window's content, so repeated windows always have the same anchor at the same offset.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from timbrel.llm.corpus import settle
from timbrel.llm.ragged import lengths_to_offsets, concat_ranges, find_runs
from timbrel.llm.words import hash_ngrams, split_batches
from timbrel.session import ensure_min_partitions

# Maps texts to one hash per symbol and the number of symbols in each text.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_POSITION_MASK = np.uint64((1 << 32) - 1)
_ALONE, _FIRST, _FURTHER = range(3)


def winnow(
    hashes: np.ndarray, counts: np.ndarray, window: int, gram: int
) -> dict[str, np.ndarray]:
    """Select the anchors of all windows of ``window`` symbols, given text lengths in ``counts``.

    Each anchor has a text index (``text``), a hash (``seed``) and an offset in the text (``at``).
    The windows that selected it cover the half-open symbol range ``[start, end)``.
    """
    ngram_hashes = hash_ngrams(hashes, gram)
    min_keys = (ngram_hashes & ~_POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width, ngrams_per_window = 1, window - gram + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step

    offsets = lengths_to_offsets(counts)
    window_starts = concat_ranges(offsets[:-1], np.maximum(counts - window + 1, 0))
    anchor_keys = min_keys[window_starts]
    run_starts, run_lengths = find_runs(anchor_keys)
    positions = (anchor_keys[run_starts] & _POSITION_MASK).astype(np.int64)
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    span_starts = window_starts[run_starts] - offsets[text_idx]
    return {
        "text": text_idx,
        "seed": ngram_hashes[positions].view(np.int64),
        "at": positions - offsets[text_idx],
        "start": span_starts,
        "end": span_starts + run_lengths - 1 + window,
    }


def find_repeated_anchors(
    texts: DataFrame,
    hash_symbols: Symbols,
    window: int,
    gram: int,
    offset_cols: list[str],
) -> DataFrame:
    """Return ``seed``, ``doc_id`` and ``offset_cols`` for anchors whose seed occurs more than once.

    Uses a single shuffle. A seed that repeats within a batch is a known duplicate, so only its
    first row is partitioned by seed alone. Its other rows, including those in the next batch, are
    salted to avoid skew. A seed present in every document therefore contributes only one unsalted
    row per input partition.
    """
    salt = when(col("kind") == _FURTHER, F.hash("doc_id", *offset_cols))
    count = F.count("*").over(Window.partitionBy("seed", salt))
    anchors = classify_anchors(
        texts, hash_symbols, window, gram, offset_cols
    ).withColumn("met", count)
    repeated = anchors.filter((col("kind") != _ALONE) | (col("met") > 1))
    return settle(repeated.select("seed", "doc_id", *offset_cols))


def classify_anchors(
    texts: DataFrame,
    hash_symbols: Symbols,
    window: int,
    gram: int,
    offset_cols: list[str],
) -> DataFrame:
    """Label each anchor with a ``kind``: unique in its batch, first of several, or a later repeat.

    The kind determines a row's shuffle partition. It must be deterministic across task retries,
    because downstream tasks may already have read the lost output, so each partition is sorted
    by ``doc_id`` first.
    """

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_seeds = np.empty(0, np.int64)
        for batch in split_batches(batches):
            anchors = winnow(*hash_symbols(batch["text"].to_pylist()), window, gram)
            order = np.argsort(anchors["seed"])
            run_starts, counts = find_runs(anchors["seed"][order])
            seeds = anchors["seed"][order[run_starts]]
            is_new = ~np.isin(seeds, hot_seeds, assume_unique=True)
            hot_seeds = seeds[counts > 1]
            kind = np.full(len(order), _FURTHER, np.int8)
            kind[order[run_starts[is_new]]] = np.where(
                counts[is_new] > 1, _FIRST, _ALONE
            )
            doc_id = batch["doc_id"].take(anchors["text"])
            columns = {"seed": anchors["seed"], "doc_id": doc_id, "kind": kind}
            yield pa.record_batch(
                columns | {c: anchors[c].astype(np.int32) for c in offset_cols}
            )

    schema = ", ".join(
        ["seed long, doc_id long, kind byte", *(f"{c} int" for c in offset_cols)]
    )
    return (
        ensure_min_partitions(texts)
        .sortWithinPartitions("doc_id")
        .mapInArrow(classify_partition, schema)
    )
