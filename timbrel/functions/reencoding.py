"""Re-encode an audio file at a lower bitrate, preserving its tags."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from timbrel.functions.retagging import migrate_tags
from timbrel.functions.signals import Signal, decode
from timbrel.functions.wav import UnreadableAudio, read_chunks, write_8bit_mono

BITRATE_KBPS = 64
_RESAMPLING_BLOCK = 1 << 17
_RINGING_SAMPLES = 256
_OVERSAMPLING = 16
# Spark and Arrow values must be under 2 GiB, which is about three days of audio at 64 kbps.
_MAX_SAMPLE_VALUE = 2**31 - 2**20

Encoder = Callable[[bytes, int], bytes]
"""Takes file content and a bitrate in kbps, and returns a raw MP3 stream without tags."""


class ReencodeResult(NamedTuple):
    """The re-encoded file, its sample count (PCM only) and the names of any dropped tags."""

    file_bytes: bytes
    samples_out: int | None
    lost_tags: list[str]


@dataclass(frozen=True)
class Reencoder:
    """Converts PCM WAVE to mono 8-bit PCM, and any other format to MP3 using ``encoder``."""

    kbps: int = BITRATE_KBPS
    encoder: Encoder | None = None

    def __post_init__(self) -> None:
        if self.kbps <= 0:
            raise ValueError(f"The bitrate must be positive, not {self.kbps}.")

    @property
    def pcm_sample_rate(self) -> int:
        """The sample rate at which mono 8-bit PCM has the target bitrate."""
        return self.kbps * 1000 // 8

    def reencode(self, content: bytes, signal: Signal | None = None) -> ReencodeResult:
        """Re-encode a file with ID3v2.3 tags, plus ID3v1 for MP3 output.

        Pass ``signal`` if the file has already been decoded.
        """
        tags = migrate_tags(content)
        if self.encoder is not None and content and read_chunks(content) is None:
            return ReencodeResult(
                tags.block + self._encode(content) + tags.trailer, None, tags.lost
            )
        signal = signal or decode(content)
        rate = self.pcm_sample_rate
        n_samples = resampled_length(signal, rate)
        if n_samples + len(tags.block) > _MAX_SAMPLE_VALUE:
            raise UnreadableAudio("output_over_2_gib")
        encoded = write_8bit_mono(resample(signal, rate), rate, tags.block)
        return ReencodeResult(encoded, n_samples, tags.lost)

    def _encode(self, content: bytes) -> bytes:
        try:
            stream = bytes(self.encoder(content, self.kbps))
        except Exception as error:
            raise UnreadableAudio(f"encoder_failed: {error}") from error
        if not stream:
            raise UnreadableAudio("encoder_failed: no output")
        return stream


def resampled_length(signal: Signal, sample_rate: int) -> int:
    """Return the number of samples after resampling to ``sample_rate``, rounded up."""
    return -(-len(signal.samples) * sample_rate // signal.sample_rate)


def resample(signal: Signal, sample_rate: int) -> Iterator[np.ndarray]:
    """Yield resampled blocks of bounded size, preserving content below both Nyquist frequencies."""
    remaining = resampled_length(signal, sample_rate)
    if Fraction(sample_rate, signal.sample_rate).denominator > _RESAMPLING_BLOCK:
        signal = _resample_by_averaging(signal, _OVERSAMPLING * sample_rate)
    up, down = Fraction(sample_rate, signal.sample_rate).as_integer_ratio()

    # Lengths are in whole common periods of the two rates, which keeps the pitch exact. Margins
    # on both sides absorb each block's ringing. The size is rounded up to four significant bits
    # to get a fast FFT length.
    periods = len(signal.samples) // down + 1
    per_block = _RESAMPLING_BLOCK // max(up, down) + 1
    margin = min(_RINGING_SAMPLES // min(up, down) + 1, per_block)
    size = min(periods, per_block) + 2 * margin
    size += -size % (1 << max(size.bit_length() - 4, 0))
    padded = np.pad(signal.samples, (margin * down, 0))
    for start in range(0, periods, size - 2 * margin):
        spectrum = np.fft.rfft(
            padded[start * down : (start + size) * down], size * down
        )
        block = np.fft.irfft(spectrum, size * up)[margin * up : -margin * up][
            :remaining
        ]
        remaining -= len(block)
        yield block * (up / down)


def _resample_by_averaging(signal: Signal, sample_rate: int) -> Signal:
    """Resample by averaging over each output period, for rates with no short common period."""
    step = signal.sample_rate / sample_rate
    edges = np.arange(resampled_length(signal, sample_rate) + 1) * step - (step - 1) / 2
    prefix_sums = np.concatenate([[0], np.cumsum(signal.samples)])
    means = np.diff(np.interp(edges, np.arange(len(prefix_sums)), prefix_sums)) / step
    return Signal(means, sample_rate, signal.channels)
