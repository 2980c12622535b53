"""A sentence-level toxicity classifier trained on document-level labels.

A document is a bag of sentences and is toxic if any sentence is: the noisy-or model from
multiple-instance learning (Maron and Lozano-Pérez 1998). A sentence is toxic with probability
``1 - exp(-hazard)``, where the hazard increases with the weights of its unigrams, word prefixes and
bigrams. A sentence with no weighted features has zero hazard, so length alone never causes a
document to be classified as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    log,
    xxhash64,
    zeroifnull,
)

from timbrel.functions.arrow import to_ragged_lists
from timbrel.llm.corpus import settle, texts_by_id, utf8
from timbrel.llm.ragged import is_run_start, segment_ids
from timbrel.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    hash_ngrams,
    split_batches,
    iter_text_slices,
)
from timbrel.session import ensure_min_partitions

THRESHOLD = 0.5

_PREFIX_LENGTHS = range(3, 9)
_BIAS = -5.0
# Minimum G statistic for selecting a feature, and the per-document cap on mentions counted in it.
_MIN_EVIDENCE, _MENTIONS_PER_DOCUMENT = 10.0, 4
_STEPS = 400
_LEARNING_RATE = 0.1
_LASSO = 0.1
_RIDGE = 0.03

_FEATURE_COUNT_SCHEMA = "feature long, mentions long, toxic long, witnesses long"
_SENTENCE_SCHEMA = "struct<start: long, end: long, score: double, text: string>"
_PREDICTION_SCHEMA = (
    f"struct<score: double, n_sentences: long, offending: array<{_SENTENCE_SCHEMA}>>"
)


class _Sentences:
    """Sentences in a batch of texts, split at line breaks or at ``.!?`` followed by whitespace.

    ``features`` has a column of hashes for each word, with 0 where a feature does not apply.
    """

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        data = np.frombuffer(words.data, np.uint8)
        is_terminator = np.isin(data[:-1], list(b".!?"), kind="sort") & (
            data[1:] <= ord(" ")
        )
        boundaries = np.flatnonzero(is_terminator | (data[1:] == ord("\n"))) + 1
        sentence_ends = boundaries[boundaries.searchsorted(words.ends)]
        is_sentence_start = is_run_start(sentence_ends)
        self.of_word = np.cumsum(is_sentence_start) - 1
        self.text = segment_ids(words.counts)[is_sentence_start]
        text_starts = words.text_starts[self.text]
        self.starts = words.starts[is_sentence_start] - text_starts
        self.ends = sentence_ends[is_sentence_start] - text_starts

        hashes = words.hashes()
        lengths = words.ends - words.starts
        leading_bytes = words.load(words.starts, 8)
        prefixes = [
            (leading_bytes << 64 - 8 * n) * (lengths > n) for n in _PREFIX_LENGTHS
        ]
        bigrams = (
            np.concatenate([hashes[:1], hash_ngrams(hashes, 2)]) * ~is_sentence_start
        )
        self.features = np.stack([hashes, bigrams, *prefixes]).view(np.int64)

    def occurrences(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence and feature indices for all occurrences of the sorted ``known`` hashes."""
        feature_idx = known.searchsorted(self.features)
        is_known = (np.append(known, 0)[feature_idx] == self.features) & (
            self.features != 0
        )
        return self.of_word[np.nonzero(is_known)[1]], feature_idx[is_known]


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the baseline hazard per document (``leak``)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, text: str | Column) -> Column:
        """Score a text, returning a struct of ``score`` (0 to 1), ``n_sentences`` and ``offending``.

        ``offending`` lists the sentences that reach the threshold or, if only the text as a whole
        reaches it, the top-scoring ones. Each has a half-open UTF-8 byte span, a score and its text.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            parts = [
                self._judge(texts[part].to_pylist()) for part in iter_text_slices(texts)
            ]
            return pa.concat_arrays(parts)

        return score_texts(utf8(text))

    def _judge(self, texts: list[bytes]) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(self.features)
        doc_idx = sentences.text
        hazards = _hazard(
            np.bincount(sentence_idx, self.weights[feature_idx], len(doc_idx))
        )
        doc_scores = -np.expm1(-self.leak - np.bincount(doc_idx, hazards, len(texts)))

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        thresholds = np.where(
            doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), THRESHOLD
        )
        flagged_idx = np.flatnonzero(
            (sentence_scores >= thresholds[doc_idx]) & (sentence_scores > 0)
        )
        starts = sentences.starts[flagged_idx]
        ends = sentences.ends[flagged_idx]
        spans = zip(doc_idx[flagged_idx], starts, ends)
        excerpts = [
            texts[i][start:end].decode(errors="replace") for i, start, end in spans
        ]
        flagged_sentences = pa.StructArray.from_arrays(
            [
                starts,
                ends,
                sentence_scores[flagged_idx],
                pa.array(excerpts, pa.string()),
            ],
            ["start", "end", "score", "text"],
        )
        offending = to_ragged_lists(
            flagged_sentences, np.bincount(doc_idx[flagged_idx], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [doc_scores, np.bincount(doc_idx, minlength=len(texts)), offending],
            ["score", "n_sentences", "offending"],
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id`` and the :meth:`ToxicityModel.judge` fields.

    Rows are scored independently, even with null or duplicate ids, and only ``doc_id`` and ``text``
    are read. Text that is null or has no words gets zero sentences and the model's minimum score.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    return texts.select("doc_id", model.judge("text").alias("judged")).select(
        "doc_id", "judged.*"
    )


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter ``docs`` to the rows that score below the threshold, leaving them unchanged."""
    return ensure_min_partitions(docs).filter(model.judge("text")["score"] < THRESHOLD)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses full texts sampled by id hash, limited to ``max_documents`` and ``max_bytes``.
    Spark counts the sample's features and selects the ``max_features`` most strongly associated
    with the label. Only their occurrences are collected to the driver.

    Null labels and labels with no matching document are ignored, and an id with conflicting labels
    is treated as toxic. With no toxic examples (including empty input), the model flags nothing.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample_order = [xxhash64("doc_id"), "doc_id"]
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = broadcast(
        settle(doc_labels.orderBy(*sample_order).limit(max_documents))
    )
    sample = settle(
        ensure_min_partitions(
            texts_by_id(docs.join(doc_labels, "doc_id", "semi")).join(
                doc_labels, "doc_id"
            )
        )
    )
    sizes = (
        sample.select("doc_id", length("text").alias("size"))
        .orderBy(*sample_order)
        .toArrow()
    )
    over_budget = sizes.filter(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_bytes
    )
    sample = sample.join(
        broadcast(docs.sparkSession.createDataFrame(over_budget)), "doc_id", "anti"
    )

    sample_labels = sample.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    is_toxic = sample_labels["toxic"].to_numpy()
    features = _select_features(sample, max_features)
    locate_fn = partial(_locate_features, known=features)
    occurrences = sample.mapInArrow(
        locate_fn, "doc_id long, start int, feature int"
    ).toArrow()
    occurrences = occurrences.sort_by(
        [(name, "ascending") for name in occurrences.column_names]
    )
    doc_ids, starts, feature_idx = (column.to_numpy() for column in occurrences.columns)
    is_sentence_start = is_run_start(doc_ids, starts)
    doc_idx = (
        sample_labels["doc_id"].to_numpy().searchsorted(doc_ids[is_sentence_start])
    )
    weights, leak = _fit(
        is_toxic, doc_idx, np.cumsum(is_sentence_start) - 1, feature_idx, len(features)
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's total mentions, toxic mentions and toxic document frequency per batch."""
    for batch in split_batches(batches):
        sentences, doc_features, mentions = (
            _Sentences(batch["text"].to_pylist()),
            [],
            [],
        )
        for features in np.split(
            sentences.features, sentences.words.offsets[1:-1], axis=1
        ):
            features, counts = np.unique(features[features != 0], return_counts=True)
            doc_features.append(features)
            mentions.append(np.minimum(counts, _MENTIONS_PER_DOCUMENT))
        is_toxic = np.repeat(
            batch["toxic"].to_pylist(), [len(features) for features in doc_features]
        )
        features, inverse = np.unique(np.concatenate(doc_features), return_inverse=True)
        mentions = np.concatenate(mentions)
        totals = [
            np.bincount(inverse, weights)
            for weights in (mentions, mentions * is_toxic, is_toxic)
        ]
        columns = [features, *(total.astype(np.int64) for total in totals)]
        yield pa.record_batch(columns, ["feature", "mentions", "toxic", "witnesses"])


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the top features overrepresented in toxic documents by G-test.

    A feature must occur in at least two toxic documents.
    """
    counts = settle(
        sample.mapInArrow(_count_features, _FEATURE_COUNT_SCHEMA)
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("mentions", "toxic", "witnesses")))
        .filter(col("mentions") > 1)
    )
    mentions = col("mentions")
    toxic_mentions = col("toxic")
    base_rate = counts.agg(F.sum(toxic_mentions) / F.sum(mentions)).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    g_statistic = 2 * sum(
        zeroifnull(observed * log(observed / (mentions * expected_rate)))
        for observed, expected_rate in (
            (toxic_mentions, base_rate),
            (mentions - toxic_mentions, 1 - base_rate),
        )
    )
    significant = counts.filter(
        (toxic_mentions > mentions * base_rate) & (g_statistic >= _MIN_EVIDENCE)
    )
    top_features = (
        significant.filter(col("witnesses") > 1)
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _locate_features(
    batches: Iterator[pa.RecordBatch], known: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sentences = _Sentences(batch["text"].to_pylist())
        sentence_idx, feature_idx = sentences.occurrences(known)
        doc_ids = batch["doc_id"].take(sentences.text[sentence_idx])
        columns = [
            doc_ids,
            sentences.starts[sentence_idx].astype(np.int32),
            feature_idx.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "feature"])


def _fit(
    is_toxic: np.ndarray,
    doc_idx: np.ndarray,
    sentence_idx: np.ndarray,
    feature_idx: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak by regularized maximum likelihood with projected Adam.

    ``doc_idx`` maps each sentence to its document. ``sentence_idx`` and ``feature_idx`` have one
    entry per feature occurrence.
    """
    params = np.append(np.full(n_features, 0.1), -4.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        weights, leak = params[:-1], np.exp(params[-1])
        weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        hazard = leak + np.bincount(doc_idx, _hazard(weight_sums), len(is_toxic))
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_sums = grad_hazard[doc_idx] / (1 + np.exp(-_BIAS - weight_sums))
        grad_weights = (
            np.bincount(feature_idx, grad_sums[sentence_idx], n_features)
            + _LASSO
            + _RIDGE * weights
        )
        gradient = np.append(grad_weights, leak * grad_hazard.sum())

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - (step - 1) / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.exp(params[-1]))
