"""Substring deduplication across documents using seed-and-extend matching.

Documents are joined on their winnowed anchors. Each seed is paired only with its earliest
occurrence, so the number of pairs is linear rather than quadratic in the number of documents that
share a passage. Each pair is then extended word by word in both directions.

Two later occurrences may share context that the earliest one lacks. To cover this, every window
around a seed that is still unmatched after extension becomes a seed for a second pass. Those seeds
already have the minimum repeat length, so two passes are sufficient.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    inline,
    size,
    sort_array,
    struct,
)

from timbrel.llm.anchors import find_repeated_anchors
from timbrel.llm.corpus import (
    aggregate_with_own_shuffle,
    settle,
    texts_by_id,
    salt_by_weight,
)
from timbrel.llm.ragged import merge_spans
from timbrel.llm.words import Words, rows_to_batch, split_batches
from timbrel.session import arrow_schema

_REPEAT_TYPE = "struct<start: int, end: int, source_id: long, source_start: int>"
_EXCERPTS_SCHEMA = (
    "doc_id long, source_id long, shift int, start int, seeds array<int>, words binary"
)
_EXTENDED_SCHEMA = f"doc_id long, matches array<{_REPEAT_TYPE}>, unmatched array<struct<seed: long, at: int>>"
_RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, repeats array<{_REPEAT_TYPE}>, text string"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, lane_seeds: int = 4096
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and passages repeated only within one document are kept. Returns
    one row per document with:

    - ``doc_id``, ``n_words`` and ``n_removed``;
    - ``repeats``: word spans ``[start, end)`` that match document ``source_id`` at
      ``source_start``. A repeat extends as long as its seeds resolve to that source, so repeats
      overlap where the source changes to an even earlier document;
    - ``text``: the original text with those words and their trailing whitespace removed.

    Every match is verified word by word, and a repeat is missed only on a 64-bit hash collision
    between two windows. Null texts become empty, short texts are unchanged, and empty input gives
    an empty result. See :func:`~timbrel.llm.corpus.texts_by_id` for the handling of null ids,
    duplicate ids and extra columns. Frequently repeated sources are salted to about
    ``lane_seeds`` seeds per row, which does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    texts = texts_by_id(docs)
    gram = (min_words + 1) // 2
    anchors = find_repeated_anchors(texts, _word_symbols, min_words, gram, ["at"])
    first_pass = settle(_seed_and_extend(texts, anchors, gram, min_words, lane_seeds))
    unmatched_windows = first_pass.select("doc_id", inline("unmatched"))
    second_pass = _seed_and_extend(
        texts, unmatched_windows, min_words, min_words, lane_seeds
    )
    grouped = first_pass.union(second_pass).groupBy("doc_id")
    matches = grouped.agg(flatten(collect_list("matches")).alias("matches"))
    remove_fn = partial(_remove_repeats, schema=arrow_schema(_RESULT_SCHEMA))
    return texts.join(matches, "doc_id", "left").mapInArrow(remove_fn, _RESULT_SCHEMA)


def _word_symbols(texts: list[bytes]):
    words = Words(texts)
    return words.hashes(), words.counts


def _seed_and_extend(
    texts: DataFrame, seeds: DataFrame, gram: int, min_words: int, lane_seeds: int
) -> DataFrame:
    """Extend each document's seeds, returning matches of ``min_words`` or more and unmatched windows.

    Full texts are never joined to each other: only source excerpts around the seeds are shuffled.
    """
    extract_fn = partial(
        _extract_source_excerpts, reach=min_words, schema=arrow_schema(_EXCERPTS_SCHEMA)
    )
    source_excerpts = texts.join(
        _build_excerpt_requests(seeds, lane_seeds), "doc_id"
    ).mapInArrow(extract_fn, _EXCERPTS_SCHEMA)
    excerpt = struct(*source_excerpts.columns[1:])
    excerpts_by_doc = source_excerpts.groupBy("doc_id").agg(
        collect_list(excerpt).alias("excerpts")
    )
    extend_fn = partial(
        _extend_seeds,
        gram=gram,
        min_words=min_words,
        schema=arrow_schema(_EXTENDED_SCHEMA),
    )
    return texts.join(excerpts_by_doc, "doc_id").mapInArrow(extend_fn, _EXTENDED_SCHEMA)


def _build_excerpt_requests(seeds: DataFrame, lane_seeds: int) -> DataFrame:
    """Group documents and their seeds into bounded request lists, keyed by the source's ``doc_id``.

    Seeds that occur in only one document are dropped. The rest are encoded as ``[shift, at]``,
    where the seed starts at word ``at`` in the document and at ``at + shift`` in the source.
    """
    location = struct("doc_id", "at")
    agg_exprs = F.min(location).alias("source"), F.max("doc_id").alias("latest")
    earliest = aggregate_with_own_shuffle(seeds, ["seed"], *agg_exprs).filter(
        "source.doc_id < latest"
    )
    seed_pairs = seeds.join(earliest, "seed").filter(location != col("source"))
    seed = array(col("source.at") - col("at"), "at")
    doc_pairs = seed_pairs.groupBy(col("source.doc_id").alias("source_id"), "doc_id")
    doc_pairs = settle(doc_pairs.agg(sort_array(collect_list(seed)).alias("seeds")))
    salted_pairs = salt_by_weight(
        doc_pairs, ["source_id"], "doc_id", size("seeds"), lane_seeds
    )
    requests = collect_list(struct("doc_id", "seeds")).alias("requests")
    salted_requests = aggregate_with_own_shuffle(
        salted_pairs, ["source_id", "lane"], requests
    )
    return salted_requests.select(col("source_id").alias("doc_id"), "requests")


def _diagonal_runs(
    seeds: list[list[int]], max_gap: int
) -> Iterator[tuple[int, list[int]]]:
    """Group sorted seeds into runs with the same shift and gaps of at most ``max_gap`` words."""
    current_shift, run = seeds[0][0], []
    for shift, pos in seeds:
        if run and (shift != current_shift or pos - run[-1] > max_gap):
            yield current_shift, run
            current_shift, run = shift, []
        run.append(pos)
    yield current_shift, run


def _extract_source_excerpts(
    batches: Iterator[pa.RecordBatch], reach: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Extract the source words within ``reach`` of each seed run; self-matches get no words."""
    rows = []
    for batch in batches:
        for source, text, requests in zip(
            batch["doc_id"], batch["text"], batch["requests"]
        ):
            source_id = source.as_py()
            words = text.as_py().split()
            for request in requests.as_py():
                doc_id = request["doc_id"]
                for shift, run in _diagonal_runs(request["seeds"], 2 * reach):
                    source_start = max(0, run[0] + shift - reach)
                    excerpt = (
                        words[source_start : run[-1] + shift + reach]
                        if source_id < doc_id
                        else []
                    )
                    rows.append(
                        (
                            doc_id,
                            source_id,
                            shift,
                            source_start - shift,
                            run,
                            b" ".join(excerpt),
                        )
                    )
            if len(rows) >= 1024:
                yield rows_to_batch(rows, schema)
                rows = []
    yield rows_to_batch(rows, schema)


def _extend_matches(words: list[bytes], excerpt: dict) -> Iterator[tuple[int, int]]:
    """Yield the maximal spans around the seeds where ``words`` match the excerpt."""
    source_words = excerpt["words"].split()
    offset = excerpt["start"]
    min_start = max(offset, 0)
    max_end = min(offset + len(source_words), len(words))
    end = 0
    for pos in excerpt["seeds"]:
        if end <= pos < max_end:
            start = end = pos
            while (
                start > min_start
                and words[start - 1] == source_words[start - 1 - offset]
            ):
                start -= 1
            while end < max_end and words[end] == source_words[end - offset]:
                end += 1
            yield start, end


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], gram: int, min_words: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = []
        for doc_id, text, excerpts in zip(
            batch["doc_id"], batch["text"], batch["excerpts"]
        ):
            words, excerpts = text.as_py().split(), excerpts.as_py()
            matches = [
                (start, end, excerpt["source_id"], start + excerpt["shift"])
                for excerpt in excerpts
                for start, end in _extend_matches(words, excerpt)
                if end - start >= min_words
            ]
            window_starts = set()
            for excerpt in excerpts:
                for pos in excerpt["seeds"]:
                    window_starts.update(range(pos + gram - min_words, pos + 1))
            for start, end, *_ in matches:
                window_starts.difference_update(range(start, end - min_words + 1))
            unmatched = [
                (
                    xxhash.xxh3_64_intdigest(b" ".join(words[pos : pos + min_words]))
                    - (1 << 63),
                    pos,
                )
                for pos in window_starts
                if 0 <= pos <= len(words) - min_words
            ]
            rows.append((doc_id.as_py(), matches, unmatched))
        yield rows_to_batch(rows, schema)


def _maximal_repeats(matches: list[dict]) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent matches that share a source and diagonal."""
    diagonals = defaultdict(list)
    for match in matches:
        shift = match["source_start"] - match["start"]
        diagonals[match["source_id"], shift].append((match["start"], match["end"]))
    return sorted(
        (start, end, source_id, start + shift)
        for (source_id, shift), spans in diagonals.items()
        for start, end in merge_spans(spans)
    )


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        documents = batch.to_pylist()
        words = Words([document["text"] for document in documents])
        rows = []
        for doc_idx, document in enumerate(documents):
            text, n_words = document["text"], words.counts[doc_idx]
            repeats = _maximal_repeats(document["matches"] or [])
            spans = merge_spans([repeat[:2] for repeat in repeats])
            if spans:
                word_starts = (
                    words.starts[words.offsets[doc_idx] :][:n_words]
                    - words.text_starts[doc_idx]
                )
                byte_offsets = [
                    word_starts[pos] if pos < n_words else len(text)
                    for span in spans
                    for pos in span
                ]
                bounds = [0, *byte_offsets, len(text)]
                text = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            n_removed = sum(end - start for start, end in spans)
            deduped_text = text.decode(errors="replace")
            rows.append((document["doc_id"], n_words, n_removed, repeats, deduped_text))
        yield rows_to_batch(rows, schema)
