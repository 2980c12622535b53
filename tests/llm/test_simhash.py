"""Test SimHash against a bit-by-bit reference, and block-table lookup against all-pairs search."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, random_words
from timbrel.llm.simhash import (
    fingerprint_documents,
    fingerprint_texts,
    find_near_fingerprints,
)
from timbrel.llm.words import Words, hash_ngrams, mix64
from timbrel.session import create_local_dataframe


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(one: int, other: int) -> int:
    return ((one ^ other) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    word_hashes = Words([(text or "").encode().lower()]).hashes()
    terms = mix64(
        np.concatenate([word_hashes[:1], hash_ngrams(word_hashes, 2)]) >> 16 << 16
    )
    weights = {
        term: count.bit_length() for term, count in Counter(terms.tolist()).items()
    }
    votes = [
        sum(w if term >> bit & 1 else -w for term, w in weights.items())
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_for_every_row(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(random_words(rng, n, 9)) for n in (2, 50, 300_000)
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )


def test_hamming_distance_increases_with_edit_size():
    rng, means = random.Random(1), []
    for n_changed in (2, 100, 400):
        originals = [random_words(rng, 400) for _ in range(50)]
        edited = [
            words[n_changed:] + random_words(rng, n_changed) for words in originals
        ]
        fingerprints = (
            fingerprint_texts([" ".join(w).encode() for w in s])
            for s in (originals, edited)
        )
        means.append(
            np.mean(list(map(distance, *(batch.tolist() for batch in fingerprints))))
        )
    assert means[0] < 4 and 10 < means[1] < 18 and 29 < means[2] < 35


@pytest.mark.parametrize(
    "radius, blocks, page_size", [(3, 5, 256), (3, 6, 4), (5, 6, 16)]
)
def test_finds_all_fingerprints_within_hamming_radius(spark, radius, blocks, page_size):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    ]
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in masks]
    rows = [
        {"doc_id": i, "fingerprint": fp, "key": 0} for i, fp in enumerate(fingerprints)
    ]
    null_rows = [{"fingerprint": 0}, {"doc_id": 999}]
    df = create_local_dataframe(
        spark, rows + null_rows, "doc_id long, fingerprint long, key int"
    )
    expected = [
        {
            "fingerprint": fp,
            "class_id": fingerprints.index(fp),
            "copies": fingerprints.count(fp),
            "near_class_ids": sorted(
                {fingerprints.index(other) for other in neighbours if other != fp}
            ),
            "n_links": len(neighbours) - 1,
        }
        for fp in set(fingerprints)
        for neighbours in [
            [other for other in fingerprints if distance(fp, other) <= radius]
        ]
    ]
    assert_same_rows(
        find_near_fingerprints(df, radius, blocks, page_size), expected, "fingerprint"
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_rows(
            find_near_fingerprints(fingerprint_documents(documents(spark, [])))
        )
        == []
    )
