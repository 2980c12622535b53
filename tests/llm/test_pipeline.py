"""Test the corpus pipeline on synthetic documents that include a test case for each stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.brute_force import assert_contiguous_sequences
from tests.llm.builders import documents, random_words

TOXIC, COPY, NEAR_COPY, QUOTING, ONLY_QUOTES, LEAKED, NULL, EMPTY, LONG = range(
    1000, 1009
)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    words = {i: random_words(rng, 200) + ["grumble"] * (i % 5 == 0) for i in range(100)}
    words |= {
        TOXIC: [*random_words(rng, 50), "grumble"],
        COPY: words[1],
        NEAR_COPY: [*words[2][:-1], "other"],
        QUOTING: ["before", *words[3][20:80], "after"],
        ONLY_QUOTES: words[4][:60] + words[6][:60],
        LEAKED: random_words(rng, 100),
        LONG: random_words(rng, 150_000),
    }
    return {i: " ".join(doc_words) for i, doc_words in words.items()} | {
        NULL: None,
        EMPTY: "",
    }


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory, tokenizer_path) -> str:
    tables_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": list(range(100)),
            "toxic": [int(i % 5 == 0) for i in range(100)],
        },
        "benchmark": {"item_id": [0], "text": [texts[LEAKED][:200]]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def test_each_stage_drops_expected_rows_and_preserves_edge_cases(spark, texts, folder):
    rows = [*texts.items(), (7, texts[7]), (COPY, texts[COPY]), (None, texts[8])]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    dropped_by_stage = [
        {TOXIC, *range(0, 100, 5)},
        {COPY, NEAR_COPY},
        {ONLY_QUOTES},
        {LEAKED},
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes
        docs = result.checkpoint()
        rows = [row for row in rows if row[0] not in dropped_ids]
        if name == "substring_dedup":
            rows = [(i, "before after" if i == QUOTING else text) for i, text in rows]
        expected = Counter(
            (i, text, None if text is None else len(text)) for i, text in rows
        )
        assert (
            Counter(map(tuple, docs.select("doc_id", "text", "n_chars").collect()))
            == expected
        )
    packed = collect_rows(corpus_pipeline.pack_sequences(spark, docs, folder))
    assert {row["doc_id"] for row in packed} == {doc_id for doc_id, _ in rows} - {None}


def test_run_packs_documents_that_pass_all_filters(spark, folder):
    packed = collect_rows(corpus_pipeline.run(spark, folder))
    expected_ids = {i for i in range(100) if i % 5} | {QUOTING, NULL, EMPTY, LONG}
    assert {row["doc_id"] for row in packed} == expected_ids
    assert [row["length"] for row in packed if row["doc_id"] == QUOTING] == [3]
    assert_contiguous_sequences(packed, 4096)


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert collect_rows(stage(spark, documents(spark, []), folder)) == []
