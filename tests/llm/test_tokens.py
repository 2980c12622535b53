"""Tests for token counting and sequence packing against the tokenizers library and brute force."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.brute_force import assert_contiguous_sequences
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_duplicate_and_null_ids,
)
from timbrel.llm.bins import best_fit_decreasing, lower_bound
from timbrel.llm.chunks import decode_chunks, distinct_chunks, supports_chunked_encoding
from timbrel.llm.encoding import Encoder
from timbrel.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from timbrel.llm.token_counts import TokenCounter, count_tokens
from timbrel.session import create_local_dataframe

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

library = cache(Tokenizer.from_file)
counter = cache(TokenCounter)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=400
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'=a1é中Σ\xa0\x85\u0301\u2003\u3000\x1c",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
fragments = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
)
text_lists = st.lists(fragments.map("".join), min_size=1, max_size=4)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def encode_batches(
    path: str, batches: list[list[str]], **options: int
) -> list[list[int]]:
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.binary())}) for texts in batches
    ]
    return [
        doc_tokens.tolist()
        for _, token_ids, token_counts in Encoder(path).encode(
            record_batches, **options
        )
        for doc_tokens in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ]


@HYPOTHESIS_SETTINGS
@given(text_lists)
def test_vectorized_bpe_counts_match_reference(tokenizer_path, texts):
    path = tokenizer_path(BYTE_BPE)
    counts = counter(path).count_texts(pa.array(texts, pa.binary()))
    assert counts.tolist() == [len(reference_token_ids(path, text)) for text in texts]


@HYPOTHESIS_SETTINGS
@given(text_lists)
def test_chunked_encoding_matches_full_text_encoding(tokenizer_path, texts):
    chunks, chunk_indices, _ = distinct_chunks(pa.array(texts, pa.binary()))
    for path in map(tokenizer_path, (BYTE_BPE, WORD_BPE)):
        chunked_ids = [
            i
            for chunk in decode_chunks(chunks.take(chunk_indices))
            for i in reference_token_ids(path, chunk)
        ]
        assert chunked_ids == [
            i for text in texts for i in reference_token_ids(path, text)
        ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_unicode_letter_encoding_matches_reference(tokenizer_path, name):
    letters = [chr(code) for code in range(0x2000) if chr(code).isalpha()]
    texts = [f"{letter} a{letter}b." for letter in letters]
    path = tokenizer_path(name)
    assert encode_batches(path, [texts]) == [
        reference_token_ids(path, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize("glossary_bytes", [0, 5000, 1 << 20])
def test_word_cache_preserves_token_ids_across_batches(
    tokenizer_path, name, glossary_bytes
):
    rng, path = random.Random(0), tokenizer_path(name)
    batches = [
        [" ".join(random_words(rng, 40, 400)) for _ in range(3)] for _ in range(8)
    ]
    batches = [
        [""],
        *batches,
        EDGE_CASE_TEXTS[1:],
        [],
        [""],
        batches[0],
        EDGE_CASE_TEXTS[1:],
    ]
    expected = [reference_token_ids(path, text) for texts in batches for text in texts]
    assert encode_batches(path, batches, glossary_bytes=glossary_bytes) == expected


def test_counts_tokens_for_every_row(spark, corpus, tokenizer_path):
    path = tokenizer_path(BYTE_BPE)
    long_word = "".join(random.Random(0).choices("abcdefgh", k=200_000))
    rows = [*with_duplicate_and_null_ids(corpus), (7, long_word), (8, "=" * 100_001)]
    expected = [
        (i, len((text or "").encode()), len(reference_token_ids(path, text)))
        for i, text in rows
    ]
    actual = count_tokens(documents(spark, rows), path).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert collect_rows(count_tokens(documents(spark, []), path)) == []


def test_token_counter_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_path(WORD_BPE))


def optimal_bin_count(lengths: list[int], capacity: int, bin_loads: tuple = ()) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*bin_loads[:i], load + first, *bin_loads[i + 1 :])))
        for i, load in enumerate((*bin_loads, 0))
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 23), min_size=1, max_size=8), st.sampled_from([23, 24]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(100, 34), 100) == 50
    assert lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_documents_round_trip_through_packed_sequences(spark, corpus, tokenizer_path):
    path, capacity = tokenizer_path(WORD_BPE), 256
    corpus = corpus | {6000: "cat " * (capacity - 1), 6001: "cat " * capacity}
    pieces_df = tokenize_into_pieces(
        documents(spark, with_duplicate_and_null_ids(corpus)), path, capacity, end_id=1
    )
    placements_df = pack_pieces(pieces_df, capacity, partition_pieces=300).placements
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(placements_df))
    }
    rows = collect_rows(placements_df.orderBy("piece"))
    restored = {doc_id: [] for doc_id in corpus}
    assert assert_contiguous_sequences(rows, capacity) == len(sequences)
    for row in rows:
        assert row["start"] == row["piece"] * capacity == len(restored[row["doc_id"]])
        token_ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")
        restored[row["doc_id"]] += token_ids[row["offset"] :][: row["length"]].tolist()
    assert restored == {
        doc_id: [*reference_token_ids(path, text), 1] for doc_id, text in corpus.items()
    }


def test_multiword_tokens_fall_back_to_full_text_encoding(
    spark, tokenizer_path, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    path = str(tmp_path / "phrases.json")
    tokenizer.add_tokens(["a a a"])
    tokenizer.save(path)
    assert not supports_chunked_encoding(tokenizer)
    for row in collect_rows(
        tokenize_into_pieces(
            documents(spark, list(enumerate(EDGE_CASE_TEXTS))), path, 4096, 1
        )
    ):
        expected = [*reference_token_ids(path, EDGE_CASE_TEXTS[row["doc_id"]]), 1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected


def test_cross_partition_exchange_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 60, 3000).tolist()
    rows = [
        {"doc_id": i, "piece": 0, "length": n, "offset": -1}
        for i, n in enumerate(lengths)
    ]
    pieces_df = create_local_dataframe(
        spark, rows, "doc_id long, piece int, length long, offset int"
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, 100, max_exchanges) for max_exchanges in (0, 2)
    )
    baseline_count = assert_contiguous_sequences(collect_rows(baseline.placements), 100)
    exchanged_count = assert_contiguous_sequences(
        collect_rows(exchanged.placements), 100
    )
    assert (
        exchanged.placements.count() == len(rows) and exchanged_count < baseline_count
    )
    assert (
        sum(row.sequences for row in baseline.certificates.collect()) == baseline_count
    )
    assert all(
        row.lower_bound <= row.sequences for row in exchanged.certificates.collect()
    )


def test_empty_input_produces_no_placements(spark, tokenizer_path):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), tokenizer_path(WORD_BPE), 16, 1
    )
    assert collect_rows(pack_pieces(pieces_df, 16).placements) == []
