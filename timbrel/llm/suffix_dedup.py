"""Byte-level substring deduplication using run-length Burrows-Wheeler indexes.

A full corpus does not fit in one index, and matching every text against every shard would be
quadratic. The corpus is therefore sharded by content: the windows around each winnowed anchor form
a segment, and identical windows can only occur in segments with the same seed. Segments with a
unique seed are filtered out, so the shuffled data is highly repetitive, which suits these indexes.
Exact duplicate documents, and duplicate segments within a document, are deduplicated beforehand.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from timbrel.llm.anchors import find_repeated_anchors, winnow
from timbrel.llm.corpus import aggregate_with_own_shuffle, settle, texts_by_id
from timbrel.llm.ragged import (
    bounded_slices,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_runs,
)
from timbrel.llm.run_index import RunLengthIndex
from timbrel.llm.words import rows_to_batch, mix64, split_batches
from timbrel.session import arrow_schema

_SHARD_BYTES = 2 << 20
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))

_SEGMENT_SCHEMA = (
    "group long, doc_id long, start long, end long, split boolean, text binary"
)
_MATCH_SCHEMA = "doc_id long, start long, end long, undecided binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, group_segments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document. Substrings are matched against the original input, may overlap and never cross
    document boundaries. The result is exact and has one row per document: ``doc_id``, ``n_bytes``,
    the maximal removed ``spans`` (half-open, in UTF-8 bytes) and the remaining bytes in ``kept``,
    which is binary because a span boundary may split a multi-byte character.

    Nothing is removed from null, empty or short texts, and empty input gives an empty result. See
    :func:`~timbrel.llm.corpus.texts_by_id` for the handling of null ids, duplicate ids and extra
    columns. Seeds with more than ``group_segments`` segments are salted into multiple groups,
    which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = texts_by_id(docs)
    duplicates = _find_exact_duplicates(texts.filter(length("text") >= min_bytes))
    matches = (
        texts.join(
            _plan_segments(texts, duplicates, min_bytes, group_segments), "doc_id"
        )
        .mapInArrow(
            partial(_extract_segments, schema=arrow_schema(_SEGMENT_SCHEMA)),
            _SEGMENT_SCHEMA,
        )
        .repartition("group")
        .sortWithinPartitions("group", "doc_id", "start")
        .mapInArrow(partial(_match_segments, min_bytes=min_bytes), _MATCH_SCHEMA)
    )
    # For salted seeds, a window's first occurrence in one group may still repeat another group's.
    is_resolved = col("undecided").isNull()
    window_spec = Window.partitionBy(
        "undecided", when(is_resolved, F.hash("doc_id", "start"))
    )
    ranked = matches.withColumn(
        "rank", row_number().over(window_spec.orderBy("doc_id", "start"))
    )
    repeats = (
        ranked.filter(is_resolved | (col("rank") > 1))
        .select(*duplicates.columns)
        .union(duplicates)
    )
    spans = repeats.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    remove_fn = partial(_remove_spans, schema=arrow_schema(_RESULT_SCHEMA))
    return texts.join(spans, "doc_id", "left").mapInArrow(remove_fn, _RESULT_SCHEMA)


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return a full-text span for each duplicate of an earlier document, so it can skip indexing."""
    size = length("text").cast("bigint").alias("end")
    digests = settle(
        texts.select("doc_id", size, unhex(sha2("text", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    duplicates = digests.join(originals, "doc_id", "anti")
    return settle(
        duplicates.select("doc_id", lit(0).cast("bigint").alias("start"), "end")
    )


def _hash_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return _BYTE_HASHES[data], np.array([len(text) for text in texts])


def _plan_segments(
    texts: DataFrame, duplicates: DataFrame, min_bytes: int, group_segments: int
) -> DataFrame:
    """Collect each document's ``segments`` with a non-unique seed and assign them to groups."""
    gram = max(1, min_bytes // 3)
    anchors = find_repeated_anchors(
        texts, _hash_bytes, min_bytes, gram, ["start", "end"]
    )
    anchors = anchors.join(duplicates.select("doc_id"), "doc_id", "anti")
    seed_counts = aggregate_with_own_shuffle(
        anchors, ["seed"], count("*").alias("count")
    ).filter("count > 1")
    n_salts = ceil(col("count") / group_segments)
    group = xxhash64("seed", pmod(xxhash64("doc_id", "start"), n_salts))
    segment = struct("start", "end", group.alias("group"), (n_salts > 1).alias("split"))
    anchors_by_doc = anchors.join(seed_counts, "seed").groupBy("doc_id")
    return settle(anchors_by_doc.agg(collect_list(segment).alias("segments")))


def _extract_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Extract the planned segments, emitting in-document duplicates as spans with empty ``text``.

    Periodic text has an anchor in every period, and would otherwise be shuffled many times over.
    """
    for batch in split_batches(batches):
        rows = []
        for doc_id, text, segments in zip(
            batch["doc_id"], batch["text"], batch["segments"]
        ):
            doc_id, text, seen, duplicate_spans = (
                doc_id.as_py(),
                text.as_py(),
                set(),
                [],
            )
            fields = (
                field.to_numpy(False).tolist() for field in segments.values.flatten()
            )
            for start, end, group, is_salted in sorted(zip(*fields)):
                if (content := text[start:end]) in seen:
                    duplicate_spans.append((start, end))
                else:
                    seen.add(content)
                    rows.append((group, doc_id, start, end, is_salted, content))
            rows += [
                (doc_id, doc_id, *span, False, b"")
                for span in merge_spans(duplicate_spans)
            ]
        yield rows_to_batch(rows, schema)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by group into size-bounded shards without splitting a group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts, _ = find_runs(batch["group"].to_numpy())
        group_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[group_starts]
        )
        for part in bounded_slices(group_bytes, _SHARD_BYTES):
            yield batch[group_starts[part.start] : group_starts[part.stop]]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def _match_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within each group, plus the unmatched windows of salted seeds."""
    for shard in _iter_shards(batches):
        joined = b"".join(shard["text"].to_pylist())
        lengths = pc.binary_length(shard["text"]).to_numpy().astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        data = np.frombuffer(joined, np.uint8)
        groups = shard["group"].to_numpy()
        is_repeat = mark_repeats(data, lengths, groups, min_bytes)

        duplicate_spans = shard.filter(lengths == 0).select(["doc_id", "start", "end"])
        yield duplicate_spans.append_column(
            "undecided", pa.nulls(len(duplicate_spans), pa.binary())
        )

        positions = np.flatnonzero(is_repeat)
        run_starts, run_lengths = find_runs(
            positions - np.arange(len(positions)),
            starts.searchsorted(positions, "right"),
        )
        nulls = pa.nulls(len(run_starts), pa.binary())
        yield _build_match_batch(
            shard, starts, positions[run_starts], run_lengths - 1 + min_bytes, nulls
        )

        is_salted = shard["split"].to_numpy(zero_copy_only=False)
        window_starts = concat_ranges(
            starts[is_salted], lengths[is_salted] - min_bytes + 1
        )
        window_starts = window_starts[~is_repeat[window_starts]]
        for part in bounded_slices(
            np.full(len(window_starts), min_bytes), _SHARD_BYTES
        ):
            content = [
                joined[pos : pos + min_bytes] for pos in window_starts[part].tolist()
            ]
            yield _build_match_batch(
                shard,
                starts,
                window_starts[part],
                min_bytes,
                pa.array(content, pa.binary()),
            )


def _build_match_batch(
    shard: pa.RecordBatch,
    segment_starts: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray | int,
    undecided: pa.Array,
) -> pa.RecordBatch:
    """Convert spans at shard-relative byte ``positions`` to a batch of document-relative spans."""
    segment_idx = segment_starts.searchsorted(positions, "right") - 1
    start = (
        shard["start"].to_numpy()[segment_idx] + positions - segment_starts[segment_idx]
    )
    columns = [shard["doc_id"].take(segment_idx), start, start + lengths, undecided]
    return pa.record_batch(columns, ["doc_id", "start", "end", "undecided"])


def mark_repeats(
    data: np.ndarray, lengths: np.ndarray, groups: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Flag each position whose ``min_bytes`` window occurs in an earlier segment of its group.

    Adjacent blocks in a group are paired as in merge sort: the earlier block is indexed, the later
    one is matched against it, and the two are merged. Fully matched segments add nothing to an
    index and are dropped, so duplicates take linear time.
    """
    is_repeat = np.zeros(len(data), bool)
    starts, lengths, groups = _prune_segments(data, lengths, groups, min_bytes)
    block_ids = concat_ranges(0, find_runs(groups)[1])
    while (is_later := block_ids % 2 == 1).any():
        pair_ids = np.cumsum(is_run_start(groups, block_ids // 2)) - 1
        is_complete_pair = np.bincount(pair_ids, is_later) > 0
        sections = (np.cumsum(is_complete_pair) - 1)[pair_ids]
        is_earlier = is_complete_pair[pair_ids] & ~is_later
        index = RunLengthIndex(
            data, starts[is_earlier], lengths[is_earlier], sections[is_earlier]
        )
        match_lengths = index.matching_statistics(
            data, starts[is_later], lengths[is_later], sections[is_later], min_bytes
        )
        is_repeat |= match_lengths >= min_bytes
        group_starts, group_sizes = find_runs(groups)
        block_ids = pair_ids - np.repeat(pair_ids[group_starts], group_sizes)
        keep_mask = match_lengths[starts] < lengths
        starts, lengths, groups, block_ids = (
            a[keep_mask] for a in (starts, lengths, groups, block_ids)
        )
    return is_repeat


def _prune_segments(
    data: np.ndarray, lengths: np.ndarray, groups: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune segments by winnowing with longer n-grams, returning starts, lengths and groups.

    Many segments share only a short line. Ruling those out takes too many anchors to shuffle, so
    it is done within the task.
    """
    anchors = winnow(_BYTE_HASHES[data], lengths, min_bytes, min_bytes - min_bytes // 8)
    seeds = anchors["seed"] ^ groups[anchors["text"]]
    _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
    segment_idx, start, end = (
        anchors[name][counts[inverse] > 1] for name in ("text", "start", "end")
    )
    run_starts, run_lengths = find_runs(segment_idx)
    segment_idx = segment_idx[run_starts]
    start = start[run_starts]
    end = end[run_starts + run_lengths - 1]
    return (
        lengths_to_offsets(lengths)[segment_idx] + start,
        end - start,
        groups[segment_idx],
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spans = [
            merge_spans(raw_spans or []) for raw_spans in batch["spans"].to_pylist()
        ]
        deduped_texts = []
        for text, doc_spans in zip(batch["text"].to_pylist(), spans):
            bounds = [0, *(pos for span in doc_spans for pos in span), len(text)]
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        n_bytes = pc.binary_length(batch["text"])
        yield pa.record_batch(
            [batch["doc_id"], n_bytes, spans, deduped_texts], schema=schema
        )
