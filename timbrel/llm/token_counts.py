"""Byte-level BPE token counting, vectorized across pre-tokens with NumPy.

The ``tokenizers`` library is used only for pre-tokenization, so that its Unicode character classes
apply. Merging is rank-synchronous: all pre-tokens in a batch are stored in one ragged array, and
each pass merges the lowest-ranked pair within every pre-token.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from timbrel.llm.chunks import (
    decode_chunks,
    distinct_chunks,
    load_tokenizer,
    supports_chunked_encoding,
)
from timbrel.llm.corpus import utf8
from timbrel.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)
from timbrel.llm.words import SLICE_BYTES, iter_text_slices
from timbrel.session import ensure_min_partitions

_NO_MERGE_RANK = np.iinfo(np.int32).max


class TokenCounter:
    """Token counter that loads a byte-level BPE merge table from tokenizer JSON into arrays."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        if not (_is_plain_byte_bpe(config) and supports_chunked_encoding(tokenizer)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        char_ids = {
            ord(token): token_id for token, token_id in vocab.items() if len(token) == 1
        }
        self._letter_ids = np.array(
            [char_ids.get(code, 0) for code in range(max(char_ids) + 1)]
        )
        self._joinable = np.zeros((len(self._letter_ids),) * 2, bool)
        for left, right in merges:
            self._joinable[ord(left[-1]), ord(right[0])] = True
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._ranks = np.append(np.argsort(pairs), _NO_MERGE_RANK).astype(np.int32)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each UTF-8 text, tokenizing each distinct chunk only once."""
        chunks, chunk_idx, lengths = distinct_chunks(texts)
        parts = [
            self._count_chunks(decode_chunks(chunks[part]))
            for part in iter_text_slices(chunks)
        ]
        counts = np.concatenate([lengths[:0], *parts])
        offsets = lengths_to_offsets(lengths)
        totals = [
            segment_sums(
                counts[chunk_idx[offsets[part.start] : offsets[part.stop]]],
                lengths[part],
            )
            for part in bounded_slices(lengths, SLICE_BYTES)
        ]
        return np.concatenate(totals)

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        pre_tokens = []
        pre_token_counts = []
        added_token_counts = []
        for chunk in chunks:
            parts = self._added.split(chunk)
            chunk_start = len(pre_tokens)
            for part in parts:
                pre_tokens.extend(
                    token for token, _ in self._pre_tokenizer.pre_tokenize_str(part)
                )
            pre_token_counts.append(len(pre_tokens) - chunk_start)
            added_token_counts.append(len(parts) - 1)
        return (
            segment_sums(self._count_pre_tokens(pre_tokens), pre_token_counts)
            + added_token_counts
        )

    def _count_pre_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        """Count the tokens in each pre-token, first splitting at boundaries no merge can cross.

        Pre-tokens have one character per byte.
        """
        chars = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), np.uint16)
        pre_token_idx = segment_ids(
            np.array([len(token) for token in pre_tokens], np.int64)
        )
        split_ids = np.cumsum(~self._joinable[np.roll(chars, 1), chars])
        starts, lengths = find_runs(pre_token_idx, split_ids)
        token_counts = self._merge(self._letter_ids[chars], lengths)
        return np.bincount(pre_token_idx[starts], token_counts, len(pre_tokens)).astype(
            np.int64
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return token counts per sequence. Each pass drops finished ones."""
        token_counts = lengths.copy()
        sequence_ids = segment_ids(lengths)
        ranks = self._rank_pairs(symbols, sequence_ids, np.arange(len(symbols)))
        while len(symbols):
            starts, lengths = find_runs(sequence_ids)
            token_counts[sequence_ids[starts]] = lengths
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep_mask = min_ranks < _NO_MERGE_RANK
            left_idx = np.flatnonzero(keep_mask & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaaa", so merge every other pair from the left.
            left_idx = left_idx[
                concat_ranges(0, find_runs(left_idx - np.arange(len(left_idx)))[1]) % 2
                == 0
            ]
            symbols[left_idx] = self._merged[ranks[left_idx]]
            ranks[left_idx], keep_mask[left_idx + 1] = -1, False
            symbols = symbols[keep_mask]
            sequence_ids = sequence_ids[keep_mask]
            ranks = ranks[keep_mask]
            merged_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[stale_idx] = self._rank_pairs(symbols, sequence_ids, stale_idx)
        return token_counts

    def _rank_pairs(
        self, symbols: np.ndarray, sequence_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at ``left_idx`` with the next in its sequence."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pairs = symbols[left_idx] << 32 | symbols[right_idx]
        pair_idx = self._pairs.searchsorted(pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (sequence_ids[left_idx] == sequence_ids[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(can_merge, self._ranks[pair_idx], _NO_MERGE_RANK)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for plain, unnormalized byte-level BPE where each merge of known tokens adds a new one."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
    ):
        return False
    known_tokens = {token for token in model["vocab"] if len(token) == 1}
    for left, right in model["merges"]:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            return False
        known_tokens.add(left + right)
    return pre_tokenizer.get("type") == "ByteLevel"


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """Count the tokens in the full text, matching ``tokenizers`` with no special tokens added.

    A special token that appears in the text counts as one token. Null text has zero tokens.
    """
    counter = TokenCounter(tokenizer_path)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count_texts(texts))

    return count(utf8(text))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (see :func:`token_count`) per row.

    Rows are counted independently, even with null or duplicate ids, and only ``doc_id`` and
    ``text`` are read. Null and empty texts give zero counts, and empty input gives an empty result.
    """
    return ensure_min_partitions(docs.select("doc_id", "text")).select(
        "doc_id",
        length(utf8("text")).cast("bigint").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    )
