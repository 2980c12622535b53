"""Migrate a file's tags to an ID3v2.3 block and an ID3v1 trailer."""

import codecs
import re
from typing import NamedTuple

from timbrel.functions.id3 import (
    Frames,
    read_frames,
    decode_text_values,
    write_id3v2_tag,
)
from timbrel.functions.wav import read_chunks

# Text frames defined in ID3v2.4 but not in ID3v2.3.
_V24_TEXT_FRAMES = (
    b"TDEN TDOR TDRC TDRL TDTG TIPL TMCL TMOO TPRO TSOA TSOP TSOT TSST".split()
)
# Other frames that contain encoded text, mapped to a regex for the bytes before the text and the
# number of strings before the payload (None if the rest is all text). Regular text frames contain
# only text, so they need no entry.
_TEXT_LAYOUTS = {
    b"APIC": (rb"[^\0]*\0.", 1),
    b"COMM": (rb"...", None),
    b"COMR": (rb"[^\0]*\0.{8}[^\0]*\0.", 2),
    b"GEOB": (rb"[^\0]*\0", 2),
    b"OWNE": (rb"[^\0]*\0.{8}", None),
    b"USER": (rb"...", None),
    b"USLT": (rb"...", None),
    b"WXXX": (rb"", 1),
}
# Offset and size of each ID3v1 text field, keyed by the equivalent ID3v2 frame ID.
_ID3V1_FIELDS = {
    b"TIT2": (3, 30),
    b"TPE1": (33, 30),
    b"TALB": (63, 30),
    b"TYER": (93, 4),
    b"COMM": (97, 30),
}
_NO_GENRE = 255


class MigratedTags(NamedTuple):
    """The new tag block and trailer (both empty if untagged) and the names of any dropped tags."""

    block: bytes
    trailer: bytes
    lost: list[str]


def migrate_tags(content: bytes) -> MigratedTags:
    """Merge a file's ID3v2 block with its ID3v1 trailer, ignoring the trailer for WAVE files.

    Text frames not supported by v2.3 become TXXX frames with their original ID as the description.
    TDRC also supplies the year if it is missing. An existing trailer backfills any frames that
    are still missing and is preserved unchanged.
    """
    lost_tags = []
    source_frames = read_frames(content, lost_tags)
    has_trailer = content[-128:-125] == b"TAG" and read_chunks(content) is None
    if source_frames is None and not has_trailer:
        return MigratedTags(b"", b"", lost_tags)

    frames = []
    for name, body in source_frames or []:
        if (v23_frame := _to_v23_frame(name, body)) is None:
            lost_tags.append(name.decode())
        else:
            frames.append(v23_frame)
    dates = (
        decode_text_values(body)[0]
        for name, body in source_frames or []
        if name == b"TDRC"
    )
    fallbacks = [
        (b"TYER", _encode_frame_body([date[:4]])) for date in dates if date is not None
    ]
    for name, body in fallbacks + (
        _read_id3v1_frames(content[-128:]) if has_trailer else []
    ):
        if name not in dict(frames):
            frames.append((name, body))
    return MigratedTags(
        write_id3v2_tag(frames),
        content[-128:] if has_trailer else write_id3v1_tag(frames),
        lost_tags,
    )


def frame_text(name: bytes, body: bytes) -> tuple[str, str | None]:
    """Return a frame's description (COMM and TXXX only) and its first text value, if any."""
    if name not in (b"COMM", b"TXXX"):
        return "", decode_text_values(body)[0] if name.startswith(b"T") else None
    values = decode_text_values(body[:1] + body[4:] if name == b"COMM" else body)
    return ("", None) if values == [None] else (values[0], [*values, ""][1])


def write_id3v1_tag(frames: Frames) -> bytes:
    """Serialise ``frames`` as a 128-byte ID3v1.1 tag, dropping whatever does not fit the format."""
    texts = {name: frame_text(name, body)[1] or "" for name, body in reversed(frames)}
    trailer = b"TAG"
    for name, (_, size) in _ID3V1_FIELDS.items():
        trailer += (
            texts.get(name, "").encode("latin-1", "replace")[:size].ljust(size, b"\0")
        )
    if track := _parse_byte(r"([0-9]{1,3})(/.*)?", texts.get(b"TRCK", ""), 0):
        trailer = trailer[:-2] + bytes([0, track])
    return trailer + bytes(
        [_parse_byte(r"\(?([0-9]{1,3})(\).*)?", texts.get(b"TCON", ""), _NO_GENRE)]
    )


def _parse_byte(pattern: str, text: str, default: int) -> int:
    match = re.fullmatch(pattern, text)
    return int(match[1]) if match and int(match[1]) < 256 else default


def _read_id3v1_frames(trailer: bytes) -> Frames:
    texts = {
        name: trailer[start : start + size].partition(b"\0")[0].rstrip(b" ")
        for name, (start, size) in _ID3V1_FIELDS.items()
    }
    marker, track, genre = trailer[-3:]
    texts[b"TRCK"] = b"%d" % track if track and not marker else b""
    texts[b"TCON"] = b"(%d)" % genre if genre != _NO_GENRE else b""
    prefixes = {b"COMM": b"\0XXX\0"}
    return [
        (name, prefixes.get(name, b"\0") + text) for name, text in texts.items() if text
    ]


def _to_v23_frame(name: bytes, body: bytes) -> tuple[bytes, bytes] | None:
    """Convert a frame's ID and text encoding to ID3v2.3, or return None if that is not possible."""
    if name in _V24_TEXT_FRAMES:
        values = decode_text_values(body)
        return (
            None
            if values == [None]
            else (b"TXXX", _encode_frame_body([name.decode(), *values]))
        )
    has_text = name.startswith(b"T") or name in (*_TEXT_LAYOUTS, b"SYLT")
    if not has_text or body[:1] not in (b"\x02", b"\x03"):
        return name, body
    prefix_pattern, n_strings = _TEXT_LAYOUTS.get(name, (b"", None))
    string_pattern = rb"(?:..)*?\0\0" if body[0] == 2 else rb".*?\0"
    text_pattern = (
        rb".*" if n_strings is None else rb"(?>%s){%d}" % (string_pattern, n_strings)
    )
    match = re.fullmatch(
        rb".(%s)(%s)(.*)" % (prefix_pattern, text_pattern), body, re.DOTALL
    )
    if match is None or name == b"SYLT":
        return None
    values = decode_text_values(body[:1] + match[2])[:n_strings]
    return name, _encode_frame_body(values, match[1]) + (
        b"\0\0" + match[3] if n_strings else b""
    )


def _encode_frame_body(values: list[str], prefix: bytes = b"") -> bytes:
    """Build a frame body with ``values`` encoded as UTF-16."""
    strings = (codecs.BOM_UTF16_LE + value.encode("utf-16-le") for value in values)
    return b"\x01" + prefix + b"\0\0".join(strings)
