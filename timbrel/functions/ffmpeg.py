"""MP3 decoding and encoding. Requires ``ffmpeg`` on each executor's ``PATH``."""

import struct
import subprocess

import numpy as np


def decode_with_ffmpeg(content: bytes) -> tuple[np.ndarray, int]:
    """Decode any FFmpeg-readable file to ``(samples, sample_rate)``, one column per channel."""
    # AU stores the sample rate and channel count in a fixed header, and needs no length up front.
    au_bytes = _convert(content, "-c:a", "pcm_f32be", "-f", "au")
    _, data_offset, _, _, sample_rate, channels = struct.unpack_from(">4s5I", au_bytes)
    return (
        np.frombuffer(au_bytes, ">f4", offset=data_offset).reshape(-1, channels),
        sample_rate,
    )


def encode_with_ffmpeg(content: bytes, kbps: int) -> bytes:
    """Encode a file's audio as an untagged MP3 stream at the given bitrate."""
    return _convert(content, "-b:a", f"{kbps}k", "-id3v2_version", "0", "-f", "mp3")


def _convert(content: bytes, *options: str) -> bytes:
    command = ["ffmpeg", "-v", "error", "-i", "pipe:0", "-vn", *options, "pipe:1"]
    result = subprocess.run(command, input=content, capture_output=True, check=False)
    if result.returncode:
        raise RuntimeError(result.stderr.decode(errors="replace").strip())
    return result.stdout
