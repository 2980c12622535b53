"""Test the uniform shuffle: exact shard sizes, write/read round trip and sampling distributions."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm.builders import documents, with_duplicate_and_null_ids
from timbrel.llm import sharding
from timbrel.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


@pytest.mark.parametrize(
    "shards, max_cells", [(7, 1 << 22), (7, 14), (1, 9), (500, 1 << 22)]
)
def test_rows_are_assigned_unique_contiguous_slots(spark, corpus, shards, max_cells):
    rows = with_duplicate_and_null_ids(corpus)
    docs = documents(spark, rows)
    sharded = shuffle_into_shards(docs, shards, lane_rows=5, max_cells=max_cells)
    assert sorted(sharded.columns) == sorted(docs.columns)
    actual = collect_rows(sharded)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    positions = sorted((row["slot"], row["shard"]) for row in actual)
    assert positions == [divmod(i, shards) for i in range(len(rows))]


def test_shuffle_is_uncorrelated_with_input_and_deterministic_per_seed(
    spark, many_partitions
):
    def get_positions(seed: int) -> np.ndarray:
        sharded = shuffle_into_shards(spark.range(0, 20_000, numPartitions=5), 10, seed)
        return np.array(sharded.orderBy("id").select("shard", "slot").collect())

    baseline = get_positions(1)
    assert (baseline == get_positions(1)).all() and (baseline == get_positions(2)).all(
        axis=1
    ).mean() < 0.01
    for buckets in (baseline[:, 0], baseline[:, 1] // 200):
        for other_buckets in (np.arange(20_000) // 2000, np.roll(buckets, 1)):
            chi_square = (
                (np.bincount(10 * other_buckets + buckets) - 200) ** 2 / 200
            ).sum()
            assert 40 < chi_square < 135


def test_matrix_follows_hypergeometric_distribution_when_population_is_split(
    monkeypatch,
):
    monkeypatch.setattr(sharding, "_LARGEST_URN", 4)
    rng = np.random.default_rng(0)
    sent = np.array([9, 0, 5])
    received = np.array([3, 6, 5])
    observed = Counter(
        sample_communication_matrix(sent, received, rng)[2, 1] for _ in range(2000)
    )
    for count in range(6):
        probability = comb(5, count) * comb(9, 6 - count) / comb(14, 6)
        assert observed[count] / 2000 == pytest.approx(probability, abs=0.035)


def test_matrix_has_exact_marginals_for_trillions_of_rows():
    sent = np.full(1000, 4 * 10**9)
    received = np.full(40, 10**11)
    matrix = sample_communication_matrix(sent, received, np.random.default_rng(0))
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()
    assert matrix.std() == pytest.approx((10**8 * 0.975) ** 0.5, rel=0.05)


def test_shards_round_trip_without_python_udfs(spark, target, capsys):
    sharded = shuffle_into_shards(spark.range(100).withColumn("a.b", lit("x")), 3)
    sharded.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        word in plan for word in ("Python", "Arrow", "Pandas")
    )
    write_shards(sharded, target)
    assert_same_rows(spark.read.parquet(target), sharded, "id")
    assert spark.read.parquet(f"{target}/shard=0").count() == 34


def test_empty_input_returns_empty_result(spark):
    assert collect_rows(shuffle_into_shards(documents(spark, []), 4)) == []
