"""Read and write integer PCM in RIFF WAVE files."""

import io
import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_INTEGER_PCM = 1
_FORMAT = "<HHIIHH"


class UnreadableAudio(Exception):
    """Raised when a file cannot be decoded. The first argument is a short, stable reason code."""


class Pcm(NamedTuple):
    """A file's PCM format and raw sample data."""

    sample_rate: int
    channels: int
    sample_bytes: int
    data: memoryview

    @property
    def n_samples(self) -> int:
        """The number of complete samples per channel."""
        return len(self.data) // (self.channels * self.sample_bytes)

    def mono(self) -> np.ndarray:
        """Downmix to mono by averaging the channels, and scale to [-1, 1)."""
        count = self.n_samples * self.channels
        width = self.sample_bytes
        if width == 1:
            values = np.frombuffer(self.data, np.uint8, count).astype(np.int16) - 128
        elif width == 3:
            padded = np.zeros((count, 4), np.uint8)
            padded[:, 1:] = np.frombuffer(self.data, np.uint8, 3 * count).reshape(
                count, 3
            )
            values = padded.view("<i4") >> 8
        else:
            values = np.frombuffer(self.data, f"<i{width}", count)
        first_channel, *other_channels = values.reshape(-1, self.channels).T
        total = first_channel.astype(np.float64)
        for channel in other_channels:
            total += channel
        total /= self.channels << (8 * width - 1)
        return total


def read_chunks(content: bytes) -> dict[bytes, tuple[memoryview, bool]] | None:
    """Map each chunk ID to ``(body, is_complete)`` for its first occurrence; None if not WAVE."""
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None
    chunks, offset = {}, 12
    while offset + 8 <= len(content):
        chunk_id, size = struct.unpack_from("<4sI", content, offset)
        body = memoryview(content)[offset + 8 : offset + 8 + size]
        chunks.setdefault(chunk_id, (body, len(body) == size))
        offset += 8 + size + size % 2
    return chunks


def read_pcm(content: bytes) -> Pcm:
    """Parse a PCM WAVE file, raising :class:`UnreadableAudio` on the first validation failure."""
    if not content:
        raise UnreadableAudio("empty")
    chunks = read_chunks(content)
    if chunks is None:
        raise UnreadableAudio("not_wav")
    fmt_body, is_complete = chunks.get(b"fmt ", (b"", False))
    if not is_complete or len(fmt_body) < struct.calcsize(_FORMAT):
        raise UnreadableAudio("unsupported")
    encoding, channels, sample_rate, _, _, bit_depth = struct.unpack_from(
        _FORMAT, fmt_body
    )
    is_valid = channels > 0 and 0 < sample_rate < 2**31
    if encoding != _INTEGER_PCM or bit_depth not in (8, 16, 24, 32) or not is_valid:
        raise UnreadableAudio("unsupported")
    data, is_complete = chunks.get(b"data", (b"", False))
    if not is_complete:
        raise UnreadableAudio("truncated")
    pcm = Pcm(sample_rate, channels, bit_depth // 8, data)
    if pcm.n_samples == 0:
        raise UnreadableAudio("no_samples")
    return pcm


def write_8bit_mono(
    blocks: Iterable[np.ndarray], sample_rate: int, tag: bytes = b""
) -> bytes:
    """Encode samples in [-1, 1] as a mono 8-bit WAVE file with an optional ID3 ``tag``.

    Blocks are quantised one at a time, so peak memory stays close to the output file size.
    """
    fmt_body = struct.pack(_FORMAT, _INTEGER_PCM, 1, sample_rate, sample_rate, 1, 8)
    file = io.BytesIO()
    start = file.write(
        _chunk(b"RIFF", b"WAVE" + _chunk(b"fmt ", fmt_body) + _chunk(b"data", b""))
    )
    for samples in blocks:
        file.write(np.clip(np.rint(samples * 128) + 128, 0, 255).astype(np.uint8))
    data_size = file.tell() - start
    file.write(bytes(data_size % 2) + (_chunk(b"id3 ", tag) if tag else b""))
    for offset, size in ((4, file.tell() - 8), (start - 4, data_size)):
        file.seek(offset)
        file.write(struct.pack("<I", size))
    return file.getvalue()


def _chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + bytes(len(body) % 2)
