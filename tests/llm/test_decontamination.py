"""Test benchmark decontamination against a brute-force reference."""

import random

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.builders import documents, random_words, with_duplicate_and_null_ids
from timbrel.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from timbrel.session import create_local_dataframe


def benchmark(spark, items: list[tuple]):
    rows = [{"item_id": item_id, "text": text, "doc_id": 1} for item_id, text in items]
    return create_local_dataframe(spark, rows, "item_id long, text string, doc_id long")


@pytest.fixture(scope="module")
def items(corpus) -> list[tuple]:
    """Return excerpts with altered case and punctuation, plus edge cases and duplicate ids."""
    rng = random.Random(2)
    texts = rng.sample([text for text in corpus.values() if text], 25)
    excerpts = [
        ", ".join(text.split()[3:][: rng.randrange(1, 40)]).title() for text in texts
    ]
    edge_cases = [
        (None, "one"),
        (2, "a " * 20),
        (10, excerpts[0]),
        (40, None),
        (41, "?!"),
        (42, "é"),
    ]
    return [*enumerate(excerpts), *edge_cases, (3, excerpts[3])]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_contamination_matches_brute_force_for_any_block_size(
    spark, corpus, items, block_bytes
):
    docs = documents(spark, with_duplicate_and_null_ids(corpus))
    result = find_contamination(docs, benchmark(spark, items), block_bytes=block_bytes)
    assert_same_rows(result, brute_force.measure_contamination(corpus, items), "doc_id")


def test_query_plan_does_not_accumulate_benchmark_blocks(spark, capsys):
    texts = {1: "red green", 2: "green blue", 3: "grey"}
    items = [(1, "red"), (2, "blue")]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), block_bytes=1
    )
    result.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert_same_rows(result, brute_force.measure_contamination(texts, items), "doc_id")


def test_longest_matches_reports_length_count_and_first_occurrence(spark):
    rng = random.Random(3)
    corpus = {
        doc_id: " ".join(random_words(rng, 60, 3))
        for doc_id in rng.sample(range(99), 20)
    }
    items = [(item_id, " ".join(random_words(rng, 25, 3))) for item_id in range(4)]
    expected = []
    for item_id, text in items:
        for start in range(25):
            suffix = brute_force.normalised_words(text)[start:]
            matches = sorted(
                (
                    -brute_force.common_prefix_length(
                        brute_force.normalised_words(doc_text)[pos:], suffix
                    ),
                    doc_id,
                    pos,
                )
                for doc_id, doc_text in corpus.items()
                for pos in range(60)
            )
            best = [match for match in matches if match[0] == matches[0][0] <= -4]
            if best:
                expected.append(
                    (str(item_id), start, -best[0][0], len(best), *best[0][1:])
                )
    result = longest_matches(
        documents(spark, corpus), benchmark(spark, items + items[:1])
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_drops_documents_at_five_percent_overlap_and_leaves_others_unchanged(spark):
    rows = [
        (1, "key" + " x" * 19),
        (2, "key" + " x" * 20),
        (2, "x"),
        (3, None),
        (None, "key"),
    ]
    docs = documents(spark, rows)
    result = remove_contaminated(docs, benchmark(spark, [(1, "Key.")]))
    assert result.columns == docs.columns
    assert (
        sorted(map(tuple, result.select("doc_id", "text").collect()), key=str)
        == rows[1:]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result = find_contamination(
        documents(spark, {1: "some words"}), benchmark(spark, [])
    )
    assert_same_rows(
        result, brute_force.measure_contamination({1: "some words"}, []), "doc_id"
    )
    assert (
        collect_rows(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "x")]))
        )
        == []
    )
