"""Test the three deduplication operators against brute force on duplicates and edge cases."""

import random

import pytest

from tests.compare import assert_same_rows, index_by_key, collect_rows
from tests.llm import brute_force
from tests.llm.builders import documents, random_words, with_duplicate_and_null_ids
from timbrel.llm.components import connected_components
from timbrel.llm.jaccard_join import jaccard_components
from timbrel.llm.substring_dedup import remove_repeated_passages
from timbrel.llm.suffix_dedup import remove_repeated_bytes


@pytest.mark.parametrize("min_bytes, group_segments", [(100, 2048), (100, 3), (17, 40)])
def test_byte_dedup_matches_brute_force(
    spark, corpus, min_bytes, group_segments, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "301"})
    docs = documents(spark, with_duplicate_and_null_ids(corpus))
    result = remove_repeated_bytes(docs, min_bytes, group_segments)
    assert_same_rows(
        result, brute_force.without_repeated_bytes(corpus, min_bytes), "doc_id"
    )


def test_byte_matches_can_overlap_but_not_cross_document_boundaries(spark):
    docs = documents(
        spark, {1: "abab" + "ab", 2: "xy", 3: "zw", 4: "xyzw", 5: "-baba-"}
    )
    actual = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(remove_repeated_bytes(docs, 4))
    }
    assert actual == {1: b"ab", 2: b"xy", 3: b"zw", 4: b"xyzw", 5: b"--"}


@pytest.mark.parametrize("min_words, lane_seeds", [(13, 16), (50, 4096), (2, 4096)])
def test_passage_dedup_matches_brute_force(spark, corpus, min_words, lane_seeds):
    docs = documents(spark, with_duplicate_and_null_ids(corpus))
    result = index_by_key(
        remove_repeated_passages(docs, min_words, lane_seeds), "doc_id"
    )
    words = {doc_id: text.split() for doc_id, text in brute_force.encode_corpus(corpus)}
    assert result.keys() == corpus.keys()
    for doc_id, expected_words in brute_force.kept_words(corpus, min_words).items():
        row = result[doc_id]
        assert row["text"].encode().split() == expected_words
        assert (
            row["n_words"]
            == len(words[doc_id])
            == row["n_removed"] + len(expected_words)
        )
        assert row["repeats"] or row["text"] == (corpus[doc_id] or "")
        for repeat in row["repeats"]:
            passage = words[doc_id][repeat["start"] : repeat["end"]]
            source_words = words[repeat["source_id"]]
            source_start = repeat["source_start"]
            assert repeat["source_id"] < doc_id and len(passage) >= min_words
            assert source_words[source_start : source_start + len(passage)] == passage


def test_passage_dedup_reports_one_maximal_span_and_preserves_remaining_whitespace(
    spark,
):
    passage = " ".join(random_words(random.Random(1), 300))
    docs = documents(
        spark, {1: f"x y {passage} z", 2: f"Intro:\n\n{passage}\tand\n an end"}
    )
    row = index_by_key(remove_repeated_passages(docs), "doc_id")[2]
    assert row["repeats"] == [
        {"start": 1, "end": 301, "source_id": 1, "source_start": 2}
    ]
    assert row["text"] == "Intro:\n\nand\n an end"


@pytest.mark.parametrize(
    "words, threshold, block", [(4, "0.85", 500), (5, "0.8", 1 << 17), (2, "0.3", 2000)]
)
def test_jaccard_components_match_brute_force(spark, corpus, words, threshold, block):
    docs = documents(spark, with_duplicate_and_null_ids(corpus))
    expected = brute_force.jaccard_groups(corpus, words, threshold)
    assert_same_rows(
        jaccard_components(docs, words, float(threshold), block), expected, "doc_id"
    )


def test_jaccard_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(100)]
    lengths = {5: 100, 4: 85, 3: 73, 2: 62}
    docs = documents(
        spark, {i: " ".join(words[:length]) for i, length in lengths.items()}
    )
    rows = index_by_key(jaccard_components(docs, 1, 0.85), "doc_id")
    actual = {i: (row["component_id"], row["n_links"]) for i, row in rows.items()}
    assert actual == {5: (3, 1), 4: (3, 2), 3: (3, 1), 2: (2, 0)}


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(300, 400)),
        (7, 7),
        (999, 999),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 900], 300
    )


@pytest.mark.parametrize(
    "operator", [remove_repeated_bytes, remove_repeated_passages, jaccard_components]
)
def test_empty_input_returns_empty_result(spark, operator):
    assert collect_rows(operator(documents(spark, []))) == []
