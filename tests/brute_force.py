"""Brute-force reference implementations of the numeric routines, independent of the library."""

import io
import math
import wave
from collections import defaultdict
from functools import cache

import numpy as np

from tests.compare import collect_rows


def read_wav(content: bytes) -> tuple[np.ndarray, int, int] | None:
    """Decode with the standard library to (mono samples, rate, channels), or None on failure."""
    try:
        with wave.open(io.BytesIO(content)) as file:
            channels, width, rate, n_frames = file.getparams()[:4]
            data = file.readframes(n_frames)
    except (wave.Error, EOFError, RuntimeError):
        return None
    if rate == 0 or n_frames == 0 or len(data) < n_frames * channels * width:
        return None
    values = np.frombuffer(data, np.uint8).reshape(-1, width) @ 256.0 ** np.arange(
        width
    )
    scale = 2.0 ** (8 * width - 1)
    values = (
        values - 128
        if width == 1
        else np.where(values >= scale, values - 2 * scale, values)
    )
    return (values / scale).reshape(-1, channels).mean(axis=1), rate, channels


@cache
def _mel_filters(rate: int) -> np.ndarray:
    def hz_to_mel(f):
        return 3 * f / 200 if f < 1000 else 15 + 27 * math.log(f / 1000) / math.log(6.4)

    def mel_to_hz(mel):
        return 200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27)

    edges = [mel_to_hz(hz_to_mel(rate / 2) * i / 129) for i in range(130)]
    f = np.arange(1025) * rate / 2048
    return np.array(
        [
            np.maximum(0, np.minimum((f - a) / (b - a), (c - f) / (c - b)))
            * 2
            / (c - a)
            for a, b, c in zip(edges, edges[1:], edges[2:])
        ]
    )


@cache
def _dct_matrix() -> np.ndarray:
    return np.array(
        [
            [
                math.sqrt((2 if k else 1) / 128)
                * math.cos(math.pi * k * (2 * n + 1) / 256)
                for k in range(20)
            ]
            for n in range(128)
        ]
    )


def frame_features(samples: np.ndarray, rate: int) -> dict[str, np.ndarray]:
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    zero_padded = np.pad(samples, 1024)
    edge_padded = np.pad(samples, 1024, mode="edge")
    mel_db, centroid, zcr = [], [], []
    for start in range(0, len(samples) + 1, 512):
        magnitudes = np.abs(np.fft.fft(zero_padded[start : start + 2048] * window))[
            :1025
        ]
        mel_db.append(
            10 * np.log10(np.maximum(_mel_filters(rate) @ magnitudes**2, 1e-10))
        )
        weighted_sum = magnitudes @ np.arange(1025) * rate / 2048
        centroid.append(weighted_sum / magnitudes.sum() if magnitudes.any() else 0.0)
        zcr.append(
            np.count_nonzero(np.diff(edge_padded[start : start + 2048] < -1e-10)) / 2048
        )
    clipped = np.maximum(mel_db, np.max(mel_db) - 80)
    return {
        "mfcc": clipped @ _dct_matrix(),
        "centroid": np.array(centroid),
        "zcr": np.array(zcr),
    }


def standardise(frames: np.ndarray) -> np.ndarray:
    std = frames.std(axis=0)
    return (frames - frames.mean(axis=0)) / np.where(std < 1e-9, np.inf, std)


def normalise_column_signs(matrix: np.ndarray) -> np.ndarray:
    return matrix * np.sign(
        matrix[np.abs(matrix).argmax(axis=0), range(matrix.shape[1])]
    )


def fit_corpus_pca(frames: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return variance ratios, sign-normalised axes and the component count for 95% variance."""
    _, s, vt = np.linalg.svd(standardise(frames), full_matrices=False)
    ratios = s**2 / np.sum(s**2)
    return (
        ratios,
        normalise_column_signs(vt.T),
        int(np.argmax(np.cumsum(ratios) >= 0.95)) + 1,
    )


def build_feature_document(features: dict[str, np.ndarray], k: int) -> dict:
    matrix = standardise(features["mfcc"]).T
    u, s, _ = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)

    def min_max_scale(series):
        return [((series - series.min()) / (np.ptp(series) or 1)).tolist()]

    return {
        "mfcc": normalise_column_signs(u[:, :k] * s[:k]),
        "spectral_centroid": min_max_scale(features["centroid"]),
        "zero_crossing_rate": min_max_scale(features["zcr"]),
    }


def network_output(tensors: dict, inputs: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = (
        np.array(tensors[name], float) for name in ("w1", "b1", "w2", "b2")
    )
    return np.maximum(inputs @ w1.T + b1.ravel(), 0) @ w2.T + b2.ravel()


def l2_normalise(vectors) -> np.ndarray:
    vectors = np.array(vectors, float)
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class BruteForceIndex:
    """Exact nearest-neighbour index that compares each query with every item."""

    def __init__(self, items: dict):
        self.ids = sorted(items)
        self.place = {item_id: i for i, item_id in enumerate(self.ids)}
        self.items = items
        self.directions = l2_normalise([items[item_id] for item_id in self.ids])

    def distances(self, vector, excluded=()) -> np.ndarray:
        dists = np.sqrt(
            np.maximum(2 - 2 * (self.directions @ l2_normalise(vector)), 0)
        ).round(6)
        dists[
            [self.place[item_id] for item_id in excluded if item_id in self.place]
        ] = np.inf
        return dists

    def nearest(self, vector, excluded=(), k: int = 5) -> list[tuple]:
        dists = self.distances(vector, excluded)
        top_k = np.argsort(dists, kind="stable")[:k]
        return [(self.ids[i], dists[i]) for i in top_k if np.isfinite(dists[i])]

    def recall(
        self, results: dict, queries: dict | None = None, excluded=None, k: int = 5
    ) -> float:
        """Validate the length, order and distances of each neighbour list and return recall@k."""
        queries = self.items if queries is None else queries
        assert results.keys() == queries.keys()
        hits = []
        for qid, neighbours in results.items():
            dists = self.distances(
                queries[qid], [qid] if excluded is None else excluded[qid]
            )
            n_expected = min(k, np.isfinite(dists).sum())
            assert (
                len({item_id for item_id, _ in neighbours})
                == len(neighbours)
                == n_expected
            )
            assert neighbours == sorted(
                neighbours, key=lambda neighbour: neighbour[::-1]
            )
            kth_distance = np.partition(dists, n_expected - 1)[n_expected - 1]
            for item_id, distance in neighbours:
                assert abs(distance - dists[self.place[item_id]]) < 1.5e-6
                hits.append(distance <= kth_distance + 1.5e-6)
        return np.mean(hits)


def to_neighbour_lists(
    result, query_col: str = "query_id", item_col: str | tuple = "track_id"
) -> dict:
    """Group ranked rows into ``{query: [(item, distance), ...]}``; ranks must be 1, 2, 3, ..."""
    neighbours = defaultdict(list)
    for row in sorted(collect_rows(result), key=lambda row: row["rank"]):
        item_id = (
            row[item_col]
            if isinstance(item_col, str)
            else tuple(row[c] for c in item_col)
        )
        neighbours[row[query_col]].append((item_id, row["distance"]))
        assert row["rank"] == len(neighbours[row[query_col]])
    return dict(neighbours)
