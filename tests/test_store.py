"""Test the feature store and its catalog with synthetic documents and deliberately corrupted exports."""

import json

import numpy as np
import pytest

from tests.builders import timestamp_at, make_document, table
from tests.compare import assert_same_rows, index_by_key, collect_rows
from timbrel.operators import catalog
from timbrel.operators.model_input import Scaling, assemble_vectors
from timbrel.operators.store import build_width_report
from timbrel.plans import store
from timbrel.plans.training import load_scaling, scale_vectors
from timbrel.queries import store_sql
from timbrel.queries.store import upsert_feature_store
from timbrel.sources.exports import parse_export
from timbrel.sources.versioned import VersionedTable


def make_json_line(oid="0" * 24, **overrides) -> str:
    fields = {"_id": {"$oid": oid}, "file_name": "a.mp3", "mfcc": [[1, None], []]}
    return json.dumps(
        fields | {"spectral_centroid": [], "zero_crossing_rate": [[0.5]]} | overrides
    )


def export(spark, lines):
    rows = [
        {"line_id": line_id, "doc_json": text} for line_id, text in enumerate(lines)
    ]
    return table(spark, "feature_dump", rows)


def test_parse_export_validates_lines_strictly(spark):
    expected_reasons = {
        make_json_line(): None,
        f" \n{make_json_line(extra={'mfcc': 1}, _mismatch='x')}\n": None,
        "": "not_json_object",
        "null": "not_json_object",
        make_json_line()[:-1]: "not_json_object",
        make_json_line() + " x": "not_json_object",
        make_json_line() + "," + make_json_line(): "not_json_object",
        make_json_line() + ',{"_seal":"0"}]': "not_json_object",
        f"[{make_json_line()}]": "not_json_object",
        make_json_line().replace('"', "'"): "not_json_object",
        make_json_line(mfcc=[[float("nan")]]): "not_json_object",
        make_json_line(mfcc=[1, 2]): "wrong_type",
        make_json_line(mfcc=[["1"]]): "wrong_type",
        make_json_line(mfcc=[["NaN"]]): "wrong_type",
        make_json_line(mfcc=[[[1]]]): "wrong_type",
        make_json_line(mfcc=[[True]]): "wrong_type",
        make_json_line(_id="abc"): "wrong_type",
        make_json_line(oid=5): "no_id",
        make_json_line(oid=""): "no_id",
        make_json_line(file_name=7): "no_file_name",
        make_json_line().replace("file_name", "File_Name"): "no_file_name",
        make_json_line(mfcc=None): "missing_features",
        make_json_line(mfcc=[None]): "missing_features",
    }
    parsed = index_by_key(parse_export(export(spark, expected_reasons)), "doc_json")
    assert {text: row["reason"] for text, row in parsed.items()} == expected_reasons
    assert parsed[make_json_line()]["mfcc"] == [[1, None], []]


def test_non_object_metadata_and_non_string_tags_parse_as_null(spark):
    mixed_tags = {
        "title": 'é"\n🎵',
        "artist": 5,
        "album": ["x"],
        "genre": "",
        "Length": "1",
        "x": 1e400,
    }
    lines = [
        make_json_line(metadata=value)
        for value in ("No metadata", None, [], '{"title": "x"}', {})
    ]
    lines.append(make_json_line(metadata=mixed_tags).replace("Infinity", "1e400"))
    rows = sorted(parse_export(export(spark, lines)).collect())
    assert [row.reason for row in rows] == [None] * 6
    actual = [row.metadata and tuple(row.metadata) for row in rows]
    assert actual == [None] * 4 + [(None,) * 5, ('é"\n🎵', None, None, "", None)]


@pytest.mark.parametrize("highest", [9, 2**63 - 1])
def test_merge_preserves_ids_and_is_idempotent(spark, target, highest):
    old_tags = {"metadata": {"title": "Old"}}
    existing_rows = [
        make_document(highest, "a.mp3"),
        make_document(2, "a.mp3", 1, **old_tags),
        make_document(3, "b.mp3"),
    ]
    lines = [make_json_line("2" * 24, mfcc=[[2]]), make_json_line("1" * 24), "junk"]
    lines += [
        make_json_line(file_name=f"{name}.mp3", mfcc=[[n]])
        for n, name in enumerate("ccd")
    ]
    merged_df = store.merge_export(
        table(spark, "feature_docs", existing_rows), export(spark, lines), target
    )

    rows = index_by_key(merged_df, "file_name")
    actions = [rows[f"{name}.mp3"]["action"] for name in "abcd"]
    assert actions == ["updated", "kept", "inserted", "inserted"]
    assert [rows["a.mp3"][column] for column in ("track_id", "mfcc", "metadata")] == [
        2,
        [[2]],
        None,
    ]
    assert rows["c.mp3"]["mfcc"] == [[1]]
    assert (
        len({rows["c.mp3"]["track_id"], rows["d.mp3"]["track_id"], highest, 2, 3}) == 5
    )
    assert (
        VersionedTable(spark, target, "quarantined_lines").read().first().doc_json
        == "junk"
    )

    first_run_df = store.read_documents(spark, target)
    store.merge_export(first_run_df, export(spark, lines), target)
    assert_same_rows(store.read_documents(spark, target), first_run_df, "file_name")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_snapshot_preserves_special_values_in_each_format(spark, target, file_format):
    edge_case = make_document(
        1, "a", 1.000001, mfcc=[[np.nan, None, np.inf], None, []], spectral_centroid=[]
    )
    latest_df = table(
        spark,
        "feature_docs",
        [edge_case | {"metadata": {}}, make_document(3, "b", mfcc=None)],
    )
    superseded_df = table(
        spark, "feature_docs", [make_document(5, "a"), make_document(2, "b")]
    )
    store.snapshot_store(latest_df.union(superseded_df), target, file_format)
    assert_same_rows(store.read_documents(spark, target), latest_df, "file_name")


def test_documents_round_trip_through_connector(spark, target):
    documents_df = table(
        spark,
        "feature_docs",
        [make_document(1, metadata={"title": "A"}), make_document(2)],
    )
    store.export_documents(
        store.snapshot_store(documents_df, target), "orc", path=f"{target}/sink"
    )
    loaded_df = store.load_documents(spark, "orc", path=f"{target}/sink")
    assert_same_rows(loaded_df, documents_df, "track_id")


def test_upsert_uses_latest_export_line_per_file(spark, data_dir, sql):
    expected = {}
    for row in sql(store_sql.LATEST_DOCUMENTS_SQL):
        merge_fields = {"action": "kept", "stored_id": row["track_id"], "oid": None}
        expected[row["file_name"]] = row | merge_fields
    for row in sql(f"FROM ({store_sql.IMPORTED_DOCUMENTS_SQL}) ORDER BY oid, line_id"):
        stored_id = expected.get(row["file_name"], {}).get("stored_id")
        action = "inserted" if stored_id is None else "updated"
        expected[row["file_name"]] = row | {"action": action, "stored_id": stored_id}

    merged_df = upsert_feature_store(spark, data_dir)
    columns = merged_df.drop("track_id").columns
    expected_rows = [
        {column: row[column] for column in columns} for row in expected.values()
    ]
    assert_same_rows(merged_df.select(columns), expected_rows, "file_name")
    existing_ids = {row["track_id"] for row in sql("FROM feature_docs")}
    for track_id, row in index_by_key(merged_df, "track_id").items():
        assert (
            track_id not in existing_ids
            if row["stored_id"] is None
            else track_id == row["stored_id"]
        )


def test_reloaded_scaling_reproduces_scaled_vectors(spark, target):
    vectors_df = assemble_vectors(
        table(spark, "feature_docs", [make_document(i) for i in range(9)])
    )
    expected_df = scale_vectors(vectors_df, target).filter("track_id = 0")
    actual_df = vectors_df.filter("track_id = 0").withColumn(
        "scaled", load_scaling(spark, target).apply()
    )
    assert_same_rows(actual_df.drop("vector"), expected_df, "track_id")


def test_retagging_is_idempotent(spark, target):
    existing_rows = [
        make_document(1, metadata={"title": "Wrong", "album": "Gone"}),
        make_document(2),
        make_document(3),
    ]
    titles = {1: ["Right"], 2: [], 8: []}
    tag_reads = [
        {"track_id": track, "read_at": timestamp_at(0), "titles": titles[track]}
        for track in titles
    ]
    documents_df = table(spark, "feature_docs", existing_rows)
    tag_reads = table(spark, "track_tags", tag_reads)
    first_run_df = store.retag_store(documents_df, tag_reads, target)
    assert [row.action for row in sorted(first_run_df.collect())] == [
        "updated",
        "unchanged",
        "not_read",
    ]
    assert_same_rows(
        first_run_df.drop("action", "metadata"),
        documents_df.drop("metadata"),
        "track_id",
    )
    second_run_df = store.retag_store(
        store.read_documents(spark, target), tag_reads, target
    )
    assert_same_rows(
        second_run_df.drop("action"), first_run_df.drop("action"), "track_id"
    )


def test_documents_are_either_valid_or_quarantined(spark, target):
    cases = [
        ({"mfcc": [[1.0] * 7, [], [1.0] * 13 + [None]]}, None),
        ({"zero_crossing_rate": [[], [0.5, np.nan]]}, None),
        ({"mfcc": None, "zero_crossing_rate": None}, ("mfcc", "null_list")),
        ({"mfcc": [[1.0] * 20, None]}, ("mfcc", "null_list")),
        ({"mfcc": [[None] * 19]}, ("mfcc", "too_few")),
        ({"mfcc": [[1.0] * 19 + [None]]}, ("mfcc", "not_finite")),
        ({"spectral_centroid": [[]]}, ("spectral_centroid", "too_few")),
        ({"zero_crossing_rate": [[-np.inf]]}, ("zero_crossing_rate", "not_finite")),
    ]
    documents_df = table(
        spark, "feature_docs", [make_document(i, **c[0]) for i, c in enumerate(cases)]
    )
    quarantined_rows = store.quarantine_documents(documents_df, target).collect()
    errors = {row.track_id: (row.bad_column, row.reason) for row in quarantined_rows}
    assert errors == {i: error for i, (_, error) in enumerate(cases) if error}
    assert index_by_key(assemble_vectors(documents_df), "track_id").keys() == {0, 1}


@pytest.mark.parametrize("count", [1, 50])
def test_constant_dimension_scales_to_zero(spark, many_partitions, count):
    rows = [make_document(i, spectral_centroid=[[0.1]]) for i in range(count)]
    vectors_df = assemble_vectors(table(spark, "feature_docs", rows))
    scaled = np.array(
        [row[0] for row in vectors_df.select(Scaling.fit(vectors_df).apply()).collect()]
    )
    assert not scaled[:, 20].any() and scaled.any() == (count > 1)


def test_width_report_detects_reruns_across_days(spark):
    day = 86_400
    rows = [
        make_document(1, "a", day),
        make_document(2, "a", day - 1),
        make_document(3, "a", day, mfcc=[]),
    ]
    report = sorted(build_width_report(table(spark, "feature_docs", rows)).collect())
    actual = [(row.insert_date.day, row.k, row.n_reruns) for row in report]
    assert actual == [(1, 3, 0), (2, 0, 1), (2, 3, 1)]


def test_skewed_artist_tracks_are_numbered_across_range_partitions(
    spark, many_partitions
):
    artists = ["Big"] * 6 + [None, "", "Unknown Artist", " ", "big", "Zoë"]
    rows = [
        make_document(
            i, "\uffff🎵aB"[i % 4] + str(i % 37), metadata={"artist": artists[i % 12]}
        )
        for i in range(600)
    ]
    documents_df = table(spark, "feature_docs", rows)
    sorted_rows = sorted(rows, key=lambda row: (row["file_name"], row["track_id"]))
    tracks_by_artist = {}
    for row in sorted_rows:
        tracks_by_artist.setdefault(
            row["metadata"]["artist"] or "Unknown Artist", []
        ).append(row["track_id"])

    positions = {
        row.list_pos: row.track_id
        for row in catalog.assign_track_positions(documents_df).collect()
    }
    assert positions == {
        position: row["track_id"] for position, row in enumerate(sorted_rows)
    }
    assert {
        r.artist: r.track_ids for r in catalog.group_by_artist(documents_df).collect()
    } == tracks_by_artist
    pages = collect_rows(
        catalog.paginate_by_artist(
            catalog.build_player_entries(documents_df), page_size=40
        )
    )
    assert sum(len(page["tracks"]) for page in pages) == len(rows)
    for page in pages:
        expected = list(enumerate(tracks_by_artist[page["artist"]]))[
            40 * page["page"] :
        ][:40]
        assert [
            (track["artist_pos"], track["track_id"]) for track in page["tracks"]
        ] == expected


def test_listing_preserves_text_and_parses_only_ascii_digit_durations(spark, target):
    durations = {
        "001999": 1,
        "9" * 15: 10**12 - 1,
        "9" * 16: None,
        "1000\n": None,
        "١٢٣٤": None,
    }
    durations |= dict.fromkeys(["", "-1", "3:25", "1234.5", " 1000"])
    title = '\N{BYTE ORDER MARK} "quoted"\r\n\N{LINE SEPARATOR}\x00🎵 '
    rows = [
        make_document(i, metadata={"title": title, "length": d})
        for i, d in enumerate(durations)
    ]
    listing = sorted(
        store.publish_listing(table(spark, "feature_docs", rows), target).collect()
    )
    assert [row.duration for row in listing] == list(durations.values())
    assert {row.title for row in listing} == {title}
