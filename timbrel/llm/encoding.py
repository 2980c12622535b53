"""Encode batches of texts as token ids while minimising calls into the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from timbrel.llm.chunks import (
    decode_chunks,
    distinct_chunks,
    load_tokenizer,
    supports_chunked_encoding,
)
from timbrel.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from timbrel.llm.words import split_batches, iter_text_slices

_BYTES_PER_CALL = 1 << 15
_MAX_CHUNKS_PER_BATCH = 1 << 17
_BATCH_BYTES = 12 << 20


class _ChunkTokenTable(NamedTuple):
    """Lookup table from text chunks to token ids. ``sizes`` holds the token count per chunk."""

    chunks: pa.Array
    ids: np.ndarray
    sizes: np.ndarray

    def find(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's table index, or -1 if it is missing or repeats an earlier chunk."""
        # index_in builds its hash table from the value set, so pass the smaller side there.
        positions = pc.index_in(self.chunks, chunks).fill_null(-1).to_numpy()
        entries = np.full(len(chunks), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        return entries


class Encoder:
    """Wraps a tokenizer file. It is stored as a JSON string because task closures are freed late."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        self._definition = tokenizer.to_str()
        self._by_chunks = supports_chunked_encoding(tokenizer)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._marks_words = (
            bool(suffix) and self._by_chunks and not tokenizer.encode(" \n").ids
        )
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocab.items() if token.endswith(suffix or "")]
        ] = True

    def encode(
        self, batches: Iterable[pa.RecordBatch], glossary_bytes: int = 24 << 20
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with the token ids of their ``text`` and the token count per row.

        Chunks from the first batches are cached, up to ``glossary_bytes``. These include the frequent
        words, which are therefore tokenized once per task. The cache size does not affect results.
        """
        # A task has one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        cache = _ChunkTokenTable(
            pa.array([], pa.binary()), np.empty(0, "<u4"), np.empty(0, np.int64)
        )
        for batch in split_batches(batches, _BATCH_BYTES):
            tokenizer = tokenizer or Tokenizer.from_str(self._definition)
            chunks, chunk_indices, counts = self._chunks_of(batch["text"])
            table, entries = self._extended(cache, tokenizer, chunks)
            if sum(column.nbytes for column in table) <= glossary_bytes:
                cache = table
            starts = lengths_to_offsets(table.sizes)[entries]
            sizes = table.sizes[entries]
            offsets = lengths_to_offsets(counts)
            for row_slice in bounded_slices(counts, _MAX_CHUNKS_PER_BATCH):
                indices = chunk_indices[
                    offsets[row_slice.start] : offsets[row_slice.stop]
                ]
                ids = table.ids[concat_ranges(starts[indices], sizes[indices])]
                yield batch[row_slice], ids, segment_sums(
                    sizes[indices], counts[row_slice]
                )

    def _chunks_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Apply :func:`distinct_chunks`, or use one chunk per text if chunked encoding is unsupported."""
        if self._by_chunks:
            return distinct_chunks(texts)
        return (
            texts.cast(pa.binary()),
            np.arange(len(texts)),
            np.ones(len(texts), np.int64),
        )

    def _extended(
        self, cache: _ChunkTokenTable, tokenizer: Tokenizer, chunks: pa.Array
    ) -> tuple[_ChunkTokenTable, np.ndarray]:
        """Return a copy of ``cache`` with any missing ``chunks`` added, and each chunk's index in it."""
        entries = cache.find(chunks)
        misses = chunks.filter(entries < 0)
        entries[entries < 0] = len(cache.chunks) + np.arange(len(misses))
        parts = iter_text_slices(misses, _BYTES_PER_CALL)
        encoded = [
            self._encode_chunks(tokenizer, decode_chunks(misses[part]))
            for part in parts
        ]
        ids, sizes = map(np.concatenate, zip((cache.ids, cache.sizes), *encoded))
        return (
            _ChunkTokenTable(pa.concat_arrays([cache.chunks, misses]), ids, sizes),
            entries,
        )

    def _encode_chunks(
        self, tokenizer: Tokenizer, chunks: list[str]
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids and the token count per chunk.

        The overhead of a call is as high as the cost of tokenizing a word. If the tokenizer marks
        word ends, alphabetic chunks are encoded in a single call. The result is used only if there
        are as many word ends as chunks, which means that each chunk was one word.
        """

        def encode_text(text: str) -> np.ndarray:
            [encoded] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(encoded.ids, "<u4")

        is_word = np.array(
            [self._marks_words and chunk.lstrip().isalpha() for chunk in chunks], bool
        )
        batched_ids = encode_text(" ".join(chunks[i] for i in np.flatnonzero(is_word)))
        word_ends = np.flatnonzero(self._ends_word[batched_ids]) + 1
        if len(word_ends) != is_word.sum():
            is_word[:], batched_ids, word_ends = False, batched_ids[:0], word_ends[:0]
        unbatched_ids = [encode_text(chunks[i]) for i in np.flatnonzero(~is_word)]

        sizes = np.zeros(len(chunks), np.int64)
        sizes[is_word], sizes[~is_word] = np.diff(word_ends, prepend=0), [
            len(tokens) for tokens in unbatched_ids
        ]
        ids = np.zeros(sizes.sum(), "<u4")
        is_batched = np.repeat(is_word, sizes)
        ids[is_batched], ids[~is_batched] = batched_ids, np.concatenate(
            [batched_ids[:0], *unbatched_ids]
        )
        return ids, sizes
