"""Exact lists for whole tables of made-up vectors: their rows, and the work that they take."""

import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.brute_force import to_neighbour_lists
from tests.builders import clustered_vectors, points
from tests.test_search import awkward_catalog, exact_neighbours
from timbrel.functions import screening
from timbrel.functions.arrow import to_lists
from timbrel.functions.neighbours import closest
from timbrel.operators import exhaustive, ordering
from timbrel.operators.exhaustive import find_exact_neighbours
from timbrel.operators.search import explode_neighbours
from timbrel.session import checkpoint, create_local_dataframe


def unclustered(count: int) -> dict:
    return dict(enumerate(np.random.default_rng(0).normal(size=(count, 64))))


def near_copies(count: int) -> dict:
    """Closer to one another than single precision can tell."""
    return {i: 1 + 1e-5 * vector for i, vector in unclustered(count).items()}


def with_outliers(count: int) -> dict:
    return clustered_vectors(count, 64) | unclustered(count // 30)


def split_in_half(vectors: dict) -> tuple[pa.Table, pa.Table]:
    block = pa.table(
        {"id": list(vectors), "vector": to_lists(np.array(list(vectors.values())))}
    )
    return block[: len(block) // 2], block[len(block) // 2 :]


def hit_rows(hits: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(hits[name].to_pylist() for name in ("query_id", "distance", "id")))
    )


def kth_neighbour_distances(block: pa.Table, k: int) -> np.ndarray:
    return (
        closest(block, block, k)["distance"]
        .to_numpy()
        .reshape(len(block), k)
        .max(axis=1)
    )


@pytest.mark.parametrize(
    "catalog", [unclustered, near_copies, with_outliers, awkward_catalog]
)
def test_the_screen_changes_no_row(monkeypatch, catalog):
    monkeypatch.setattr(screening, "_GROUP_ROWS", 7)
    left, right = split_in_half(catalog(601))
    assert hit_rows(screening.knn_within_block(left, 6)) == hit_rows(
        closest(left, left, 6)
    )

    bounds = np.concatenate(
        [kth_neighbour_distances(left, 6), kth_neighbour_distances(right, 6)]
    )
    bounds[::50], bounds[1::5] = np.inf, np.nan
    found = screening.knn_between_blocks(left, bounds[:300], right, bounds[300:], 6)
    unscreened = hit_rows(closest(left, right, 6)) + hit_rows(closest(right, left, 6))
    assert hit_rows(found) == [hit for hit in unscreened if hit[1] <= bounds[hit[0]]]


def test_the_screen_leaves_few_pairs_to_be_ranked(monkeypatch):
    monkeypatch.setattr(screening, "closest", searches := Mock(wraps=closest))
    left, right = split_in_half(unclustered(6000))
    screening.knn_within_block(left, 2)
    screening.knn_between_blocks(
        left,
        kth_neighbour_distances(left, 2),
        right,
        kth_neighbour_distances(right, 2),
        2,
    )
    pairs = sum(
        len(call.args[0]) * len(call.args[1]) for call in searches.call_args_list
    )
    assert pairs < 3 * 3000**2 / 10


@pytest.mark.parametrize("catalog", [unclustered, near_copies, with_outliers])
def test_a_vector_travels_to_about_half_of_the_blocks_at_most(
    spark, monkeypatch, catalog
):
    steps, map_blocks = {}, exhaustive._map_blocks

    def recorded(rows, lists_of, *layout):
        steps[lists_of.__name__] = rows
        return map_blocks(rows, lists_of, *layout)

    monkeypatch.setattr(exhaustive, "_map_blocks", recorded)
    vectors = catalog(600)
    found = to_neighbour_lists(
        explode_neighbours(
            find_exact_neighbours(points(spark, vectors), block_rows=100)
        )
    )
    assert found == exact_neighbours(vectors)
    [journeys] = steps["receive"].agg(F.sum(size("guests"))).first()
    assert journeys < 0.6 * 600 * 5


def test_single_vectors_are_shuffled_only_to_be_thinned_sorted_and_packed(
    spark, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    steps = Mock(wraps=checkpoint)
    for module in (exhaustive, ordering):
        monkeypatch.setattr(module, "checkpoint", steps)
    vectors = clustered_vectors(60)
    vectors |= {i: vectors[0] for i in range(5)}
    lists = find_exact_neighbours(points(spark, vectors))
    for step in [lists, *(call.args[0] for call in steps.call_args_list)]:
        step.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*vector#", capsys.readouterr().out)) == 3
    )
    assert to_neighbour_lists(explode_neighbours(lists)) == exact_neighbours(vectors)


def test_null_and_repeated_ids(spark):
    east = [1.0, 0.0]
    north = [0.0, 1.0]
    west = [-1.0, 0.1]
    south = [0.0, -1.0]
    rows = [
        (1, east),
        (1, east),
        (None, south),
        (2, south),
        (3, west),
        (3, [5.0]),
        (4, [5.0]),
    ]
    rows += [(i, north) for i in (5, 6, 7, 7, 8)] + [(9, None), (10, [])]
    rows = [{"id": name, "vector": vector} for name, vector in rows]
    lists = find_exact_neighbours(
        create_local_dataframe(spark, rows, "id bigint, vector array<double>"), k=2
    )
    found = sorted(map(tuple, lists.select("query_id", "neighbours.id").collect()))
    once = [(4, [3, 5]), (5, [6, 7]), (6, [5, 7]), (8, [5, 6])]
    assert found == sorted(once + 2 * [(1, [2]), (3, [4, 5]), (7, [5, 6])])
