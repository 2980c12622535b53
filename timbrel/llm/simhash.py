"""SimHash fingerprints (Charikar 2002) and near-duplicate search (Manku, Jain and Sarma 2007)."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from timbrel.llm.corpus import aggregate_with_own_shuffle, settle, utf8
from timbrel.llm.ragged import is_run_start, segment_ids, find_runs
from timbrel.llm.words import Words, hash_ngrams, mix64, iter_text_slices
from timbrel.session import ensure_min_partitions

FINGERPRINT_BITS = 64

_TERM_BITS = 48
_SIGNS = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)


def fingerprint_texts(texts: list[bytes]) -> np.ndarray:
    """Compute signed 64-bit fingerprints for a batch of fewer than 65,536 texts."""
    words = Words(texts, lower=True)
    word_hashes = words.hashes()
    text_ids = segment_ids(words.counts).astype(np.uint64)
    bigram_hashes = np.concatenate([word_hashes[:1], hash_ngrams(word_hashes, 2)])
    terms = (
        np.where(is_run_start(text_ids), word_hashes, bigram_hashes)
        >> FINGERPRINT_BITS - _TERM_BITS
    )
    terms = np.sort(text_ids << _TERM_BITS | terms)
    run_starts, term_counts = find_runs(terms)
    weights = np.frexp(term_counts)[1].astype(np.float64)
    row_offsets = (terms[run_starts] >> _TERM_BITS).astype(np.int64) * 256
    term_bytes = (
        mix64(terms[run_starts] << FINGERPRINT_BITS - _TERM_BITS)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    # Sum weights per byte value first, so each term costs 8 additions instead of 64.
    bit_scores = [
        np.bincount(row_offsets + byte_values, weights, 256 * len(texts)).reshape(
            -1, 256
        )
        @ _SIGNS
        for byte_values in term_bytes.T
    ]
    return (
        np.packbits(np.hstack(bit_scores) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def simhash(text: str | Column) -> Column:
    """Compute the 64-bit SimHash of a text, independent of the rest of the corpus.

    Text is split on ASCII whitespace, and A-Z are lowercased. The terms are the first word and all
    word bigrams, since unigrams would make all long texts in a language look similar. A term that
    occurs ``n`` times has weight ``1 + floor(log2 n)``, added for the set bits of its hash and
    subtracted for the rest. Tied bits are 0, as are all bits for null text or text without words.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = [
            fingerprint_texts(texts[batch_slice].to_pylist())
            for batch_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(batches))

    return fingerprint(utf8(text))


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / FINGERPRINT_BITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null and duplicate ids.

    Only the ``doc_id`` and ``text`` columns are read.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    return texts.select("doc_id", simhash("text").alias("fingerprint"))


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return a signed 64-bit mask selecting the key bits of each hash table.

    Fingerprints within Hamming distance ``radius`` differ in at most that many blocks. There is one
    table per combination of the remaining blocks, so near duplicates share a key in at least one.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {FINGERPRINT_BITS}."
        )
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int | None = None,
    page_size: int = 256,
) -> DataFrame:
    """Find all neighbours within Hamming distance ``radius`` of each fingerprint.

    Returns one row per distinct ``fingerprint``: ``class_id`` (its smallest ``doc_id``), ``copies``
    (its row count), the sorted ``near_class_ids`` and ``n_links`` (the number of other rows within
    the radius of each member). Join on ``fingerprint`` to get the members. Rows with a null id or
    fingerprint are dropped, duplicate rows count as copies, and empty input yields empty output.

    ``num_blocks`` defaults to ``radius + 2``. More blocks mean more tables with longer keys, which
    pays off above a billion fingerprints. Buckets are read in pages of about ``page_size`` entries.
    Neither setting affects the result.
    """
    masks = lit(table_masks(radius, num_blocks or radius + 2)).cast("array<bigint>")
    grouped = (
        fingerprints.select("doc_id", "fingerprint").dropna().groupBy("fingerprint")
    )
    classes = settle(
        grouped.agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
    )
    entries = classes.select("*", posexplode(masks).alias("table", "key"))
    entries = entries.withColumn("key", col("key").bitwiseAND(col("fingerprint")))
    bucket_keys = ["table", "key"]
    bucket_sizes = aggregate_with_own_shuffle(
        entries, bucket_keys, count("*").alias("count")
    )
    entries = settle(entries.join(bucket_sizes.filter(col("count") > 1), bucket_keys))

    page_id = pmod(xxhash64("class_id"), ceil(col("count") / page_size)).alias("page")
    candidates = collect_list(struct(*classes.columns)).alias("listed")
    pages = entries.groupBy(*bucket_keys, page_id).agg(candidates)

    def is_new_neighbour(candidate: Column) -> Column:
        """Return whether the candidate is a near duplicate not already found in an earlier table."""
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        earlier_masks = F.slice(masks, 1, col("table"))
        is_first_match = forall(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0
        )
        return bit_count(diff_bits).between(1, radius) & is_first_match

    neighbours = (
        entries.join(pages, bucket_keys)
        .select("fingerprint", F.filter("listed", is_new_neighbour).alias("near"))
        .filter(size("near") > 0)
        .groupBy("fingerprint")
        .agg(flatten(collect_list("near")).alias("near"))
    )
    near_classes = coalesce("near", array())
    return classes.join(neighbours, "fingerprint", "left").select(
        *classes.columns,
        sort_array(near_classes["class_id"]).alias("near_class_ids"),
        aggregate(
            near_classes["copies"], col("copies") - 1, lambda acc, x: acc + x
        ).alias("n_links"),
    )
