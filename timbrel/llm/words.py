"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timbrel.llm.ragged import bounded_slices, lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Working arrays are tens of times larger than the text, so they are made for this much at a time.
SLICE_BYTES = 1 << 19

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of a column without nulls that hold whole texts of about ``limit`` bytes together."""
    return bounded_slices(pc.binary_length(column).to_numpy() + 64, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column holds about ``limit`` bytes."""
    for batch in batches:
        for part in iter_text_slices(batch["text"], limit):
            yield batch[part]


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows whose values are in the order of ``schema``, as one batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes: a polynomial, built by doubling its width."""
    if len(hashes) < length:
        return hashes[:0]
    grams, width = hashes, 1
    for bit in f"{length:b}"[1:]:
        grams = (
            grams[:-width] * np.uint64(pow(_GOLDEN_GAMMA, width, 1 << 64))
            + grams[width:]
        )
        width *= 2
        if bit == "1":
            grams = grams[:-1] * np.uint64(_GOLDEN_GAMMA) + hashes[width:]
            width += 1
    return grams


class Words:
    """The maximal runs of bytes other than ``separators``, which must include the line break.

    ``data`` holds the texts, each from ``text_starts`` and followed by a line break. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has the ``counts[t]`` words from ``offsets[t]``.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = False
    ):
        joined = b"\n".join([*texts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        in_word = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def load(self, places: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each place of ``data``, as one number."""
        every_eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return every_eight[places] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]

    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.load(self.starts, lengths)) + lengths.astype(np.uint64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        block = concat_ranges(1, further)
        values = self.load(self.starts[word] + 8 * block, lengths[word] - 8 * block)
        np.add.at(
            hashes,
            word,
            mix64(values + block.astype(np.uint64) * np.uint64(_GOLDEN_GAMMA)),
        )
        return mix64(hashes)
