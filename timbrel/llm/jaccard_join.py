"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated, and sets with too many unique shingles are pruned. The remaining
sets are sorted rarest shingle first. Two sets can only be similar if their prefixes in that order
share two shingles, which reduces the problem to an overlap join. Spark partitions it into tiles of
bounded size. In each tile, the size-aware join in :mod:`timbrel.llm.overlap` generates candidates,
which are verified locally. Tiles emit link counts and a spanning forest, so pairs are never
materialised as rows.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from timbrel.functions.arrow import flatten_values, to_ragged_lists
from timbrel.llm.components import connected_components
from timbrel.llm.corpus import (
    aggregate_with_own_shuffle,
    settle,
    texts_by_id,
    salt_by_weight,
)
from timbrel.llm.overlap import SizeAwareIndex
from timbrel.llm.ragged import distinct, lengths_to_offsets, concat_ranges, segment_sums
from timbrel.llm.words import Words, hash_ngrams, split_batches
from timbrel.operators.joins import filter_by_keys
from timbrel.session import ensure_min_partitions

_SETS_SCHEMA = "doc_id long, digest binary, n_shingles long, shingles array<long>"
_LINKS_SCHEMA = "set_id long, tree long, n long"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Link documents with Jaccard similarity >= ``threshold`` and find the connected components.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's set contains its
    distinct n-grams of ``shingle_words`` words as 64-bit hashes; a shorter document has a single
    shingle. Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its component, including its own) and ``n_links`` (the number of other documents directly
    linked to it).

    Texts that are null or have no words have no links, and empty input gives an empty result. Null
    and duplicate ids and other columns are handled as in :func:`~timbrel.llm.corpus.texts_by_id`.
    A tile holds about ``2 * block_shingles`` shingles; the tile size does not affect results.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a shingle must have words."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    overlap = 2 if 2 * min_jaccard > 1 else 1
    texts = ensure_min_partitions(texts_by_id(docs))
    doc_digests, distinct_sets = _deduplicate_sets(texts, shingle_words, min_jaccard)

    linkable = distinct_sets.filter("linkable").select("set_id", "copies", "n_shingles")
    linkable_texts = filter_by_keys(
        texts, linkable.select(col("set_id").alias("doc_id"))
    )
    shingled = settle(
        linkable_texts.mapInArrow(
            partial(_build_shingle_sets, length=shingle_words), _SETS_SCHEMA
        )
    )
    sets = _assign_blocks(
        _apply_prefix_filter(shingled, linkable, min_jaccard, overlap), block_shingles
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_jaccard, overlap)

    tiles = _build_tiles(sets, overlap, block_shingles).repartition("host", "lane")
    links = settle(
        tiles.groupBy("host", "lane").applyInArrow(find_links, _LINKS_SCHEMA)
    )
    roots = connected_components(links.select("set_id", "tree")).toDF("set_id", "root")
    link_counts = links.groupBy("set_id").agg(F.sum("n").alias("n"))
    distinct_sets = distinct_sets.join(roots, "set_id", "left").join(
        link_counts, "set_id", "left"
    )
    return doc_digests.join(
        settle(distinct_sets.drop("n_shingles")), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "set_id", "doc_id").alias("component_id"),
        (zeroifnull("n") + zeroifnull(col("copies") - 1)).alias("n_links"),
    )


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], length: int, hash_range: float = 1.0
) -> Iterator[pa.RecordBatch]:
    """Yield each set's digest and size, and its shingles in the lowest ``hash_range`` of the hash space."""
    max_hash = np.uint64(int(hash_range * 2**64) - 1)
    for batch in split_batches(batches):
        words = Words(batch["text"].to_pylist(), lower=True)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, length)
        sets = [
            (
                distinct(ngrams[start : start + count - length + 1])
                if count >= length
                else hash_ngrams(hashes[start : start + count], max(count, 1))
            )
            for start, count in zip(words.offsets.tolist(), words.counts.tolist())
        ]
        sampled = [shingles[shingles <= max_hash] for shingles in sets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "n_shingles": [len(shingles) for shingles in sets],
                "shingles": to_ragged_lists(
                    np.concatenate(sampled).view(np.int64),
                    [len(shingles) for shingles in sampled],
                ),
            }
        )


def _min_overlap(min_jaccard: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach ``min_jaccard``."""
    return expr(
        f"(n_shingles * {min_jaccard.numerator} - 1) div {min_jaccard.denominator} + 1"
    )


def _deduplicate_sets(
    texts: DataFrame, length: int, min_jaccard: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest``, and one row per distinct set with a ``linkable`` flag.

    Shingles unique to a set limit its overlap with every other set. Counting them across the corpus
    for a sample of the hash space is enough to prune most sets. The rest remain linkable.
    """
    shingle_fn = partial(
        _build_shingle_sets,
        length=length,
        hash_range=min(1.0, 1.1 - float(min_jaccard)),
    )
    sketches = settle(texts.mapInArrow(shingle_fn, _SETS_SCHEMA))
    sketches = sketches.withColumn("owner", xxhash64("digest"))
    unique_shingle_counts = (
        sketches.select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter(col("owner") == col("other"))
        .groupBy("owner")
        .count()
    )
    distinct_sets = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "owner", "n_shingles")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        .join(unique_shingle_counts, "owner", "left")
        .withColumn(
            "linkable",
            col("n_shingles") - zeroifnull("count") >= _min_overlap(min_jaccard),
        )
    )
    return sketches.select("doc_id", "digest", "n_shingles"), settle(
        distinct_sets.drop("owner", "count")
    )


def _apply_prefix_filter(
    shingled: DataFrame, distinct_sets: DataFrame, min_jaccard: Fraction, overlap: int
) -> DataFrame:
    """Return the remaining candidate sets with their ``shared`` shingles and ``prefix`` length."""
    postings = shingled.select(
        col("doc_id").alias("set_id"), explode("shingles").alias("shingle")
    )
    frequencies = aggregate_with_own_shuffle(
        postings, ["shingle"], F.count("*").alias("count")
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    required_overlap = greatest(_min_overlap(min_jaccard), lit(overlap))
    return settle(
        postings.join(frequencies.filter(col("count") > 1), "shingle")
        .groupBy("set_id")
        .agg(sorted_shingles.alias("shared"))
        .join(distinct_sets, "set_id")
        .withColumn("prefix", (size("shared") - required_overlap + overlap).cast("int"))
        .filter(col("prefix") >= overlap)
    )


def _set_weight() -> Column:
    """Return a set's weight: its shingle count plus a fixed overhead that bounds the rows per tile."""
    return size("shared") + 32


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set a ``block`` by its minimum hash, which tends to co-locate similar sets."""
    n_blocks = math.ceil(
        (sets.agg(F.sum(_set_weight())).first()[0] or 1) / block_shingles
    )
    with_min_hash = sets.withColumn("family", array_min("shared"))
    salted = salt_by_weight(
        with_min_hash, ["family"], "set_id", _set_weight(), max(1, block_shingles // 2)
    )
    block = pmod(xxhash64("family", "lane"), lit(n_blocks))
    return settle(salted.select(*sets.columns, block.alias("block")))


def _build_tiles(sets: DataFrame, overlap: int, block_shingles: int) -> DataFrame:
    """Build the rows of each tile, keyed by ``(host, lane)``.

    Lane 0 holds only the host block; other lanes also hold a bucket of its probe sets. A set probes
    each lower-numbered block whose prefixes contain at least ``overlap`` of its own prefix shingles.
    """
    shingle = explode(F.slice("shared", 1, col("prefix"))).alias("shingle")
    prefixes = sets.select("set_id", "block", shingle)
    block_index = prefixes.select("shingle", col("block").alias("host")).distinct()
    probes = prefixes.join(block_index, "shingle").filter(col("host") < col("block"))
    probes = probes.groupBy("set_id", "host").count().filter(col("count") >= overlap)
    probes = settle(
        probes.join(sets.select("set_id", _set_weight().alias("weight")), "set_id")
    )
    probes = salt_by_weight(probes, ["host"], "set_id", col("weight"), block_shingles)
    probes = settle(probes.select("set_id", "host", (col("lane") + 1).alias("lane")))

    build_side = sets.withColumn("host", col("block"))
    replicated = build_side.join(probes.select("host", "lane").distinct(), "host")
    self_join_tiles = build_side.withColumn("lane", lit(0))
    return self_join_tiles.unionByName(replicated).unionByName(
        sets.join(probes, "set_id")
    )


def _join_tile(tile: pa.Table, min_jaccard: Fraction, overlap: int) -> pa.Table:
    """Return each linked set's ``tree`` (its local component's smallest id) and linked document count ``n``."""
    tile = tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
    ids, copies, n_shingles = (
        tile[name].to_numpy() for name in ("set_id", "copies", "n_shingles")
    )
    n_build = int(np.sum(tile["block"].to_numpy() == tile["host"].to_numpy()))
    sizes = tile["shared"].combine_chunks().value_lengths().to_numpy()
    starts = lengths_to_offsets(sizes)
    prefix_lengths = tile["prefix"].to_numpy().astype(np.int64)
    vocabulary, shingles = np.unique(
        flatten_values(tile["shared"]), return_inverse=True
    )
    index = SizeAwareIndex(
        shingles[concat_ranges(starts[:-1], prefix_lengths)],
        prefix_lengths,
        n_build,
        overlap,
    )

    def filter_by_jaccard(
        intersection: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = n_shingles[probe] + n_shingles[candidates] - intersection
        return candidates[
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        ]

    marked_by = np.full(len(vocabulary), -1)
    roots = ids.copy()
    link_counts = np.zeros_like(copies)
    for probe in range(n_build if n_build < len(tile) else 0, len(tile)):
        candidates = index.candidates(probe)
        candidates = candidates[candidates < probe]
        candidates = filter_by_jaccard(
            np.minimum(n_shingles[probe], n_shingles[candidates]), probe, candidates
        )
        marked_by[shingles[starts[probe] : starts[probe + 1]]] = probe
        in_probe = (
            marked_by[shingles[concat_ranges(starts[candidates], sizes[candidates])]]
            == probe
        )
        linked = filter_by_jaccard(
            segment_sums(in_probe, sizes[candidates]), probe, candidates
        )
        if len(linked):
            link_counts[linked] += copies[probe]
            link_counts[probe] += copies[linked].sum()
            merged_roots = distinct(roots[np.append(linked, probe)])
            roots[np.isin(roots, merged_roots[1:])] = merged_roots[0]
    return pa.table({"set_id": ids, "tree": roots, "n": link_counts}).filter(
        link_counts > 0
    )
