"""Tests for the toxicity classifier on synthetic text where words starting with "grum" are toxic."""

import random

import pytest
from pyspark.sql.functions import desc

from tests.compare import index_by_key, collect_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, random_words
from timbrel.llm.toxicity import remove_toxic, score_toxicity, train_toxicity
from timbrel.session import create_local_dataframe


def make_toxicity_sample(
    rng: random.Random, n_sentences: int, toxic_word: str | None
) -> tuple[str, str | None]:
    """Return a random text and the sentence containing the toxic word, or None if there is none."""
    sentences = [
        " ".join(random_words(rng, 8, 300)) + rng.choice(".!?")
        for _ in range(n_sentences)
    ]
    toxic_sentence = (
        toxic_word
        and f"Éh {' '.join(random_words(rng, 3, 300))} {toxic_word} {sentences[0]}"
    )
    sentences.insert(rng.randrange(n_sentences), toxic_sentence or f"Éh {sentences[0]}")
    return rng.choice(" \n").join(sentences), toxic_sentence


def make_labelled_df(spark, labels: list[tuple]):
    rows = [
        {"doc_id": doc_id, "toxic": toxic, "text": "extra"} for doc_id, toxic in labels
    ]
    return create_local_dataframe(spark, rows, "doc_id long, toxic int, text string")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    toxic_words = [
        f"grum{rng.randrange(999)}" if i % 6 == 0 else None for i in range(400)
    ]
    rows = [
        (i, make_toxicity_sample(rng, rng.randrange(1, 30), word)[0])
        for i, word in enumerate(toxic_words)
    ]
    labels = [(i, int(word is not None)) for i, word in enumerate(toxic_words)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (500, 0), (999, 1)]
    docs_df = documents(spark, [*rows, *rows[:9], (500, None), (None, "no id")])
    return docs_df, make_labelled_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_detects_and_locates_unseen_toxic_words_at_any_document_length(spark, model):
    rng = random.Random(1)
    sentence_counts = [*range(1, 59), 30_000, 30_000]
    samples = [
        make_toxicity_sample(rng, n, f"Grumble{i}" if i % 2 else None)
        for i, n in enumerate(sentence_counts)
    ]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(samples)])
    for doc_id, row in index_by_key(score_toxicity(docs_df, model), "doc_id").items():
        text, toxic_sentence = samples[doc_id]
        assert row["n_sentences"] == sentence_counts[doc_id] + 1
        assert (row["score"] >= 0.5) == (toxic_sentence is not None)
        assert [span["text"] for span in row["offending"]] == [toxic_sentence] * bool(
            toxic_sentence
        )
        for span in row["offending"]:
            assert text.encode()[span["start"] : span["end"]].decode() == toxic_sentence


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs_df = documents(
        spark, {0: "", 1: "a grum1.", 2: "grum22 b", 3: "a grum1. grum22 b"}
    )
    clean_probs = {
        row.doc_id: 1 - row.score for row in score_toxicity(docs_df, model).collect()
    }
    assert clean_probs[3] == pytest.approx(
        clean_probs[1] * clean_probs[2] / clean_probs[0], rel=1e-3
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")]
    docs_df = documents(spark, [*rows, (None, "grum7")])
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(rows) + 1 and all(0 <= score <= 1 for score in scores)
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(rows)
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []


def test_training_is_independent_of_row_order(training, model):
    retrained = train_toxicity(
        *(df.orderBy(desc("doc_id")).repartition(5) for df in training)
    )
    assert retrained.features.tolist() == model.features.tolist()
    assert retrained.weights.tolist() == model.weights.tolist()


def test_empty_training_set_flags_no_documents(spark, training):
    empty_model = train_toxicity(documents(spark, []), make_labelled_df(spark, []))
    assert remove_toxic(training[0], empty_model).count() == training[0].count()
    assert len(train_toxicity(*training, max_bytes=10).features) == 0
