"""Decode an audio file and extract frame-level features."""

import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from timbrel.functions.wav import UnreadableAudio, read_pcm

FRAME_FEATURES = ("mfcc", "centroid", "zcr")
_FRAMES_PER_BLOCK = 64
_FILTER_BANDS = 8
_TINY = 1e-10

Decoder = Callable[[bytes], tuple[np.ndarray, int]]
"""Decodes a file to samples in [-1, 1] (one column per channel if multichannel) and their rate."""


class Signal(NamedTuple):
    """Decoded audio, downmixed to mono, at its native sample rate."""

    samples: np.ndarray
    sample_rate: int
    channels: int


def decode(content: bytes, decoder: Decoder | None = None) -> Signal:
    """Decode PCM WAVE directly, falling back to ``decoder`` for other formats."""
    try:
        pcm = read_pcm(content)
        return Signal(pcm.mono(), pcm.sample_rate, pcm.channels)
    except UnreadableAudio as pcm_error:
        if decoder is None or str(pcm_error) not in ("not_wav", "unsupported"):
            raise
    try:
        samples, sample_rate = decoder(content)
        samples, sample_rate = np.asarray(samples, np.float64), int(sample_rate)
    except Exception as error:
        raise UnreadableAudio(f"decoder_failed: {error}") from error
    return to_mono_signal(samples, sample_rate)


def to_mono_signal(samples: np.ndarray, sample_rate: int) -> Signal:
    """Validate an external decoder's output and downmix it to mono."""
    if samples.size == 0:
        raise UnreadableAudio("no_samples")
    if sample_rate <= 0 or samples.ndim not in (1, 2) or not np.isfinite(samples).all():
        raise UnreadableAudio("decoder_failed: invalid samples or rate")
    samples = samples.reshape(len(samples), -1)
    return Signal(samples.mean(axis=1), sample_rate, samples.shape[1])


@dataclass(frozen=True)
class FrameAnalyser:
    """Extracts features of centred, overlapping frames (Davis and Mermelstein 1980; Slaney 1998)."""

    frame_length: int = 2048
    hop_length: int = 512
    n_mels: int = 128
    n_mfcc: int = 20
    top_db: float = 80.0
    _tables: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def analyse(
        self, signal: Signal, features: Collection[str] = FRAME_FEATURES
    ) -> dict[str, np.ndarray]:
        """Compute the requested features, each with one entry per frame."""
        results = {}
        if "zcr" in features:
            results["zcr"] = self._crossing_rates(signal.samples)
        if "mfcc" not in features and "centroid" not in features:
            return results

        window, frequencies, bands, dct_basis = self._tables_for(signal.sample_rate)
        centroids, log_mels = [], []
        for frames in self._frame_blocks(signal.samples):
            magnitudes = np.abs(np.fft.rfft(frames * window))
            if "centroid" in features:
                total = magnitudes.sum(axis=1)
                centroids.append(magnitudes @ frequencies / np.where(total, total, 1))
            if "mfcc" in features:
                power = np.square(magnitudes, out=magnitudes)
                energies = np.hstack([power[:, bins] @ band for bins, band in bands])
                log_mels.append(10 * np.log10(np.maximum(energies, _TINY)))
        if centroids:
            results["centroid"] = np.concatenate(centroids)
        if log_mels:
            min_db = max(block.max() for block in log_mels) - self.top_db
            results["mfcc"] = np.vstack(
                [np.maximum(block, min_db) @ dct_basis for block in log_mels]
            )
        return results

    def _frame_blocks(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield frames in blocks that fit the CPU cache, zero-padding both ends of the signal."""
        n_frames = len(samples) // self.hop_length + 1
        for first_frame in range(0, n_frames, _FRAMES_PER_BLOCK):
            count = min(_FRAMES_PER_BLOCK, n_frames - first_frame)
            padded = np.zeros((count - 1) * self.hop_length + self.frame_length)
            start = first_frame * self.hop_length - self.frame_length // 2
            segment = samples[max(start, 0) : start + len(padded)]
            padded[max(-start, 0) :][: len(segment)] = segment
            yield sliding_window_view(padded, self.frame_length)[:: self.hop_length]

    def _crossing_rates(self, samples: np.ndarray) -> np.ndarray:
        """Compute each frame's zero-crossing rate. Edge padding adds no crossings, so is skipped."""
        is_negative = samples < -_TINY
        crossings = np.flatnonzero(is_negative[1:] != is_negative[:-1])
        starts = (
            np.arange(0, len(samples) + 1, self.hop_length) - self.frame_length // 2
        )
        start_idx, end_idx = np.searchsorted(
            crossings, [starts, starts + self.frame_length - 1]
        )
        return (end_idx - start_idx) / self.frame_length

    def _tables_for(self, sample_rate: int) -> tuple:
        """Return the periodic Hann window, bin frequencies, mel filters and orthonormal DCT-II.

        Results are cached per sample rate.
        """
        if sample_rate not in self._tables:
            if len(self._tables) >= 32:
                self._tables.clear()
            frequencies = np.fft.rfftfreq(self.frame_length) * sample_rate
            angles = np.outer(np.arange(self.n_mels) + 0.5, np.arange(self.n_mfcc))
            dct_basis = np.cos(np.pi * angles / self.n_mels)
            self._tables[sample_rate] = (
                np.hanning(self.frame_length + 1)[:-1],
                frequencies,
                _split_into_bands(_mel_filters(frequencies, self.n_mels)),
                dct_basis / np.linalg.norm(dct_basis, axis=0),
            )
        return self._tables[sample_rate]


def _mel_filters(frequencies: np.ndarray, n_mels: int) -> np.ndarray:
    """Build unit-area triangular filters evenly spaced in mels (logarithmic above 1 kHz)."""
    max_hz = frequencies[-1]
    log_step = math.log(6.4) / 27
    max_mel = (
        3 * max_hz / 200 if max_hz < 1000 else 15 + math.log(max_hz / 1000) / log_step
    )
    mels = np.linspace(0, max_mel, n_mels + 2)
    edges = np.where(mels < 15, 200 * mels / 3, 1000 * np.exp((mels - 15) * log_step))
    filters = [
        np.interp(frequencies, (low, peak, high), (0, 2 / (high - low), 0))
        for low, peak, high in sliding_window_view(edges, 3)
    ]
    return np.column_stack(filters)


def _split_into_bands(filters: np.ndarray) -> list[tuple[slice, np.ndarray]]:
    """Group adjacent filters and trim each group to the bins it covers, skipping most zeros."""
    bands = []
    for band in np.array_split(filters, _FILTER_BANDS, axis=1):
        is_nonzero = band.any(axis=1)
        bins = slice(is_nonzero.argmax(), len(is_nonzero) - is_nonzero[::-1].argmax())
        bands.append((bins, np.ascontiguousarray(band[bins])))
    return bands
