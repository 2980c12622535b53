"""Split texts into independently tokenizable chunks, so each distinct chunk is tokenized once.

Tokenization time is dominated by per-word work, and in a batch of prose the number of distinct
words is only about a tenth of the total.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from timbrel.llm.ragged import lengths_to_offsets
from timbrel.llm.words import iter_text_slices

# Contains every kind of chunk boundary, to detect tokenizers that use context across them.
_PROBE_TEXT = "Ab cd, ef.gh ij...  It's 12 k.\n\n l,m  \nné ß 中 文 <n> o \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and the chunk count per text.

    Splits before a space or newline that follows a visible character, and between an ASCII
    letter and a full stop or comma.
    """
    joined = b"".join(texts)
    padded = np.frombuffer(b"\0\0\0" + joined, np.uint8)
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]

    def in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return values - np.uint8(low) <= high - low

    # No Unicode whitespace character starts with these UTF-8 bytes.
    after_visible = in_range(prev1, 0x21, 0x7E) | in_range(prev2, 0xC3, 0xDF)
    after_visible |= in_range(prev3, 0xE4, 0xED)
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(".")) | (current == ord(","))
    is_boundary = np.append(
        (is_space & after_visible) | (is_punct & in_range(prev1 | 0x20, *b"az")), True
    )
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    chunks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return chunks, np.diff(offsets.searchsorted(text_starts))


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks, each chunk's index into them, and the chunk count per text."""
    parts = [
        _split_into_chunks(texts[part].to_pylist()) for part in iter_text_slices(texts)
    ]
    encoded = (
        pa.chunked_array([chunks for chunks, _ in parts]).dictionary_encode().chunks
    )
    indices = np.concatenate(
        [np.empty(0, np.int32), *(part.indices for part in encoded)]
    )
    chunks = encoded[-1].dictionary if encoded else texts[:0]
    return chunks, indices, np.concatenate([counts for _, counts in parts])


def decode_chunks(chunks: pa.Array) -> list[str]:
    """Decode chunks as UTF-8, using the replacement character for invalid bytes."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]


def supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a text chunk by chunk gives the same ids as encoding it whole."""
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
        ):
            return False
    chunks = decode_chunks(_split_into_chunks([_PROBE_TEXT.encode()])[0])
    full_ids, *chunk_ids = (
        tokenizer.encode(t, add_special_tokens=False).ids
        for t in (_PROBE_TEXT, *chunks)
    )
    return full_ids == [token for ids in chunk_ids for token in ids]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a JSON tokenizer with truncation and padding disabled. It is serialized to tasks by value."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
