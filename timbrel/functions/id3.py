"""Minimal ID3v2 support: parse frames, read five metadata fields and serialise tags."""

import re
import zlib
from contextlib import suppress

from timbrel.functions.wav import read_chunks

# ID3v2 frame ID for each metadata field.
FIELD_FRAMES = {
    "title": b"TIT2",
    "artist": b"TPE1",
    "album": b"TALB",
    "genre": b"TCON",
    "length": b"TLEN",
}
# ID3v2 text encodings, indexed by the first byte of the frame body.
_ENCODINGS = ("latin-1", "utf-16", "utf-16-be", "utf-8")
_HEADER = re.compile(rb"ID3[\x03\x04][^\xff].[\x00-\x7f]{4}", re.DOTALL)
_FRAME_NAME = re.compile(rb"[A-Z0-9]{4}")
# Guard against decompression bombs: a malicious tag could expand to 1000 times its size.
_MAX_INFLATED_BYTES = 16 << 20

Frames = list[tuple[bytes, bytes]]


def read_frames(content: bytes, skipped: list[str] | None = None) -> Frames | None:
    """Parse an ID3v2.3 or v2.4 tag into ``(frame ID, body)`` pairs; None if absent or truncated.

    Appends unreadable frame IDs to ``skipped``, or ``ID3v2`` if the entire tag is unreadable.
    """
    chunks = read_chunks(content)
    skipped = [] if skipped is None else skipped
    block = content if chunks is None else bytes(chunks.get(b"id3 ", (b"",))[0])
    size = _from_syncsafe(block[6:10])
    if not _HEADER.match(block) or len(block) < 10 + size:
        skipped += ["ID3v2"] * block.startswith(b"ID3")
        return None
    is_v4 = block[3] == 4
    unsynchronised = block[5] & 0x80
    has_extended_header = block[5] & 0x40
    tag = block[10 : 10 + size]
    if unsynchronised and not is_v4:
        tag = _resynchronise(tag)
    read_size = _from_syncsafe if is_v4 else int.from_bytes
    offset = read_size(tag[:4]) + (0 if is_v4 else 4) if has_extended_header else 0

    frames = []
    remaining_bytes = _MAX_INFLATED_BYTES + size
    while id_match := _FRAME_NAME.match(tag, offset):
        end = offset + 10 + read_size(tag[offset + 4 : offset + 8])
        if end > len(tag):
            skipped.append(id_match[0].decode())
            break
        flags = tag[offset + 9]
        body = tag[offset + 10 : end]
        if is_v4 and (unsynchronised or flags & 0x02):
            body = _resynchronise(body)
        if (body := _decode_frame_body(body, flags, is_v4, remaining_bytes)) is None:
            skipped.append(id_match[0].decode())
        else:
            frames.append((id_match[0], body))
            remaining_bytes -= len(body)
        offset = end
    return frames


def read_metadata(content: bytes) -> dict[str, str | None] | None:
    """Return the first value of each metadata field, or None if there is no readable tag."""
    frames = read_frames(content)
    return None if frames is None else _extract_fields(frames)


def write_id3v2_tag(frames: Frames) -> bytes:
    """Serialise ``frames`` as an ID3v2.3 tag."""
    tag = b"".join(
        name + len(body).to_bytes(4) + b"\x00\x00" + body for name, body in frames
    )
    size = bytes((len(tag) >> shift) & 0x7F for shift in (21, 14, 7, 0))
    return b"ID3\x03\x00\x00" + size + tag


def _extract_fields(frames: Frames) -> dict[str, str | None]:
    first_by_id = dict(reversed(frames))
    return {
        field: (
            decode_text_values(first_by_id[frame_id])[0]
            if frame_id in first_by_id
            else None
        )
        for field, frame_id in FIELD_FRAMES.items()
    }


def decode_text_values(body: bytes) -> list[str | None]:
    """Decode a text frame's null-separated values. Return ``[None]`` for an unknown encoding."""
    encoding_id = body[0] if body else 0
    if encoding_id >= len(_ENCODINGS):
        return [None]
    text = body[1:].decode(_ENCODINGS[encoding_id], "replace")
    return [value.lstrip("\ufeff") for value in text.split("\0")]


def _decode_frame_body(
    body: bytes, flags: int, is_v4: bool, max_bytes: int
) -> bytes | None:
    """Strip the group byte and data length indicator, then decompress the body if needed.

    Returns None if the frame is encrypted or cannot be decompressed within ``max_bytes``.
    """
    if is_v4:
        grouped, compressed, encrypted, has_size = (
            flags & bit for bit in (0x40, 0x08, 0x04, 0x01)
        )
    else:
        grouped, compressed, encrypted, has_size = (
            flags & bit for bit in (0x20, 0x80, 0x40, 0x80)
        )
    if encrypted:
        return None
    body = body[bool(grouped) + 4 * bool(has_size) :]
    if not compressed:
        return body
    decompressor = zlib.decompressobj()
    with suppress(zlib.error):
        body = decompressor.decompress(body, max(max_bytes, 1))
    return body if decompressor.eof else None


def _resynchronise(data: bytes) -> bytes:
    return data.replace(b"\xff\x00", b"\xff")


def _from_syncsafe(data: bytes) -> int:
    return sum((byte & 0x7F) << shift for byte, shift in zip(data, (21, 14, 7, 0)))
