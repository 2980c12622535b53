"""Detect benchmark contamination in a training corpus using per-shard suffix arrays.

Each task builds a word-level suffix array over a few megabytes of whole documents at a time, and
searches it for every suffix of every benchmark item. Texts are never shuffled. The benchmark is sent
to tasks in blocks of bounded size. Each block takes one pass over the corpus, which completes before
the next block is read.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are
compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    desc,
    flatten,
    sort_array,
    struct,
)

from timbrel.functions.arrow import to_ragged_lists
from timbrel.llm.corpus import settle, texts_by_id, utf8
from timbrel.llm.ragged import distinct, segment_ids, concat_ranges
from timbrel.llm.suffix_array import build_suffix_array
from timbrel.llm.words import NOT_ALPHANUMERIC, Words, split_batches
from timbrel.operators.joins import filter_by_keys
from timbrel.operators.ordering import top_n_per_key
from timbrel.session import ensure_min_partitions

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_HITS_SCHEMA = (
    "doc_id long, n_words long, hits array<long>, item_ids array<string>, longest long"
)
_MATCHES_SCHEMA = "item_id string, item_start long, length long, doc_id long, doc_start long, count long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an
    entire shorter item. Returns one row per document: ``doc_id``, ``n_words``, ``hit_words``
    (zero-based positions), the matched ``item_ids`` (as sorted strings), ``longest_match`` (the
    length in words of the longest exact match among the hits) and ``contaminated``, which is true
    if there are hits and they cover at least ``min_percent`` of the words.

    Texts and items that are null or have no words match nothing. An item with a null id produces
    hits but is not listed, and duplicate item ids are listed once. An empty benchmark flags no
    documents, and an empty corpus gives an empty result. Null and duplicate document ids and other
    columns are handled as in :func:`~timbrel.llm.corpus.texts_by_id`.
    """
    passes = _search_shards(
        docs, benchmark, partial(_find_hits, window=window), _HITS_SCHEMA, block_bytes
    )
    # The first pass emits every document, so later passes only need the rows with hits.
    hits = _materialise_and_union(
        df.filter("longest > 0") if i else df for i, df in enumerate(passes)
    )

    def merge_arrays(col_name: str):
        return sort_array(
            array_distinct(array_compact(flatten(collect_list(col_name))))
        )

    merged = hits.groupBy("doc_id", "n_words").agg(
        merge_arrays("hits").alias("hit_words"),
        merge_arrays("item_ids").alias("item_ids"),
        F.max("longest").alias("longest_match"),
    )
    hit_count = F.size("hit_words").cast("bigint")
    meets_threshold = 100 * hit_count >= min_percent * col("n_words")
    return merged.withColumn("contaminated", (hit_count > 0) & meets_threshold)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    flagged_ids = (
        find_contamination(docs, benchmark, **kwargs)
        .filter("contaminated")
        .select("doc_id")
    )
    return filter_by_keys(docs, settle(flagged_ids), keep=False)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact corpus match of at least ``min_words`` starting at each item word.

    Returns ``item_id``, ``item_start``, ``length``, the number of ``occurrences``, and the
    ``doc_id`` and ``doc_start`` of the first occurrence. Positions are zero-based word offsets.
    Nulls and duplicates are handled as in :func:`find_contamination`.
    """
    items = benchmark.select("item_id", "text").distinct()
    match_fn = partial(_find_matches, min_words=min_words)
    matches = _materialise_and_union(
        _search_shards(docs, items, match_fn, _MATCHES_SCHEMA, block_bytes)
    )
    merged = matches.groupBy("item_id", "item_start", "length").agg(
        F.sum("count").alias("occurrences"),
        F.min(struct("doc_id", "doc_start")).alias("first"),
    )
    longest = top_n_per_key(merged, ["item_id", "item_start"], [desc("length")])
    return longest.select("*", "first.*").drop("first")


class _HashedTexts:
    """Texts as odd-valued word hashes, each text ending in a 0 sentinel that no match can cross."""

    def __init__(self, texts: list[bytes], ids: pa.Array):
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        self.ids, self.counts = ids, words.counts
        self.symbols = np.insert(words.hashes() | np.uint64(1), words.offsets[1:], 0)
        self.text_of = segment_ids(words.counts + 1)
        self.word_of = concat_ranges(0, words.counts + 1)


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_HashedTexts]:
    """Yield at least one block of whole items. Only a block's last item can overflow ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("string"), utf8("text"))
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        if size >= block_bytes:
            yield _HashedTexts(texts, pa.array(ids, pa.string()))
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size += len(text) + 16
    yield _HashedTexts(texts, pa.array(ids, pa.string()))


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    match_fn: Callable,
    schema: str,
    block_bytes: int,
) -> Iterator[DataFrame]:
    """For each benchmark block, yield ``match_fn(shard, suffix_array, items)`` over all shards."""

    def search_partition(
        items: _HashedTexts, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SHARD_BYTES):
            batch = batch.sort_by("doc_id")
            shard = _HashedTexts(batch["text"].to_pylist(), batch["doc_id"])
            yield match_fn(shard, build_suffix_array(shard.symbols), items)

    texts = ensure_min_partitions(texts_by_id(docs))
    for block in _benchmark_blocks(benchmark, block_bytes):
        yield texts.mapInArrow(partial(search_partition, block), schema)


def _materialise_and_union(passes: Iterable[DataFrame]) -> DataFrame:
    """Checkpoint each pass, then union them. A lazy union would send every block to every task."""
    return reduce(DataFrame.union, map(settle, passes))


def _iter_match_ranges(
    shard: _HashedTexts, order: np.ndarray, items: _HashedTexts
) -> Iterator[tuple]:
    """For lengths 1, 2, ..., yield the item suffixes that still match and their suffix array ranges."""

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        for _ in range(int(np.max(high - low)).bit_length()):
            mid = (low + high) // 2
            symbol = shard.symbols.take(
                order.take(mid, mode="clip") + length, mode="clip"
            )
            is_less = (symbol < targets) & (low < high)
            low = np.where(is_less, mid + 1, low)
            high = np.where(is_less, high, mid)
        return low

    suffixes, length = np.flatnonzero(items.symbols), 0
    low, high = np.zeros_like(suffixes), np.full_like(suffixes, len(order))
    while len(suffixes):
        targets = items.symbols[suffixes + length]
        low = lower_bound(targets, low, high)
        high = lower_bound(targets + np.uint64(1), low, high)
        is_match = (low < high) & (targets != 0)
        suffixes, low, high, length = (
            suffixes[is_match],
            low[is_match],
            high[is_match],
            length + 1,
        )
        yield length, suffixes, low, high


def _find_hits(
    shard: _HashedTexts, order: np.ndarray, items: _HashedTexts, window: int
) -> pa.RecordBatch:
    match_lengths = np.zeros(len(order), np.int64)
    pairs = [np.empty(0, np.int64)]
    for length, suffixes, low, high in _iter_match_ranges(shard, order, items):
        item_indices = items.text_of[suffixes]
        min_lengths = np.minimum(items.counts[item_indices], window)
        # Suffixes with the same prefix so far share a range; all other ranges are disjoint.
        intervals = distinct((low << 32 | high - low)[length >= min_lengths])
        match_lengths[order[concat_ranges(intervals >> 32, intervals & 0xFFFFFFFF)]] = (
            length
        )
        for i in np.flatnonzero(length == min_lengths):
            pairs.append(
                distinct(shard.text_of[order[low[i] : high[i]]]) << 32 | item_indices[i]
            )

    positions = np.arange(len(order))
    n_docs = len(shard.ids)
    hit_positions = np.flatnonzero(
        np.maximum.accumulate(positions + match_lengths) > positions
    )
    unique_pairs = distinct(np.concatenate(pairs))
    return pa.record_batch(
        {
            "doc_id": shard.ids,
            "n_words": shard.counts,
            "hits": to_ragged_lists(
                shard.word_of[hit_positions],
                np.bincount(shard.text_of[hit_positions], minlength=n_docs),
            ),
            "item_ids": to_ragged_lists(
                items.ids.take(unique_pairs & 0xFFFFFFFF),
                np.bincount(unique_pairs >> 32, minlength=n_docs),
            ),
            "longest": np.maximum.reduceat(
                match_lengths, np.flatnonzero(shard.word_of == 0)
            ),
        }
    )


def _find_matches(
    shard: _HashedTexts, order: np.ndarray, items: _HashedTexts, min_words: int
) -> pa.RecordBatch:
    best_matches = np.zeros((len(items.symbols), 3), np.int64)
    for length, suffixes, low, high in _iter_match_ranges(shard, order, items):
        best_matches[suffixes] = np.column_stack([np.full_like(low, length), low, high])
    suffixes = np.flatnonzero(best_matches[:, 0] >= max(min_words, 1))
    lengths, lows, highs = best_matches[suffixes].T
    first_positions = np.array(
        [order[low:high].min() for low, high in zip(lows, highs)], np.int64
    )
    return pa.record_batch(
        {
            "item_id": items.ids.take(items.text_of[suffixes]),
            "item_start": items.word_of[suffixes],
            "length": lengths,
            "doc_id": shard.ids.take(shard.text_of[first_positions]),
            "doc_start": shard.word_of[first_positions],
            "count": highs - lows,
        }
    )
