"""The command line: one command per job. Later commands read the target of earlier ones."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.ffmpeg import decode_with_ffmpeg, encode_with_ffmpeg
from timbrel.functions.reencoding import BITRATE_KBPS
from timbrel.operators.recommend import answer_requests
from timbrel.operators.search import NEIGHBOURS, SEED, explode_neighbours
from timbrel.operators.store import find_outdated_tracks
from timbrel.plans.compression import compress_corpus
from timbrel.plans.indexing import TrackIndex
from timbrel.plans.ingest import ingest_audio
from timbrel.plans.recommender import train_and_recommend
from timbrel.plans.store import (
    merge_export,
    publish_catalog,
    publish_listing,
    read_documents,
)
from timbrel.queries import (
    audio,
    catalog,
    frames,
    listening,
    models,
    similarity,
    store,
    streams,
)
from timbrel.session import build_session, create_local_dataframe
from timbrel.sources.exports import read_export
from timbrel.sources.messages import stream_topic
from timbrel.sources.schemas import SCHEMAS
from timbrel.sources.tables import stream_files
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming.history import keep_personal_suggestions
from timbrel.streaming.plays import count_plays, monitor_delivery
from timbrel.streaming.runtime import await_queries
from timbrel.streaming.suggestions import serve_messages, read_served_suggestions

QUERIES = {
    name: function
    for module in (
        audio,
        frames,
        store,
        catalog,
        models,
        similarity,
        listening,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("timbrel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.run(spark, options).show(truncate=40)


def _compress(spark: SparkSession, options: Namespace) -> DataFrame:
    """Re-encode a corpus at a lower bitrate."""
    encoder = encode_with_ffmpeg if options.ffmpeg else None
    source = _resolve_corpus(spark, options)
    manifest = compress_corpus(
        spark, source, options.target, options.kbps, encoder, options.tree
    )
    return manifest.groupBy("ok").agg(
        {"*": "count", "bytes_in": "sum", "bytes_out": "sum"}
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn a corpus into feature documents; a rerun decodes only what is new."""
    decoder = decode_with_ffmpeg if options.ffmpeg else None
    source = _resolve_corpus(spark, options)
    documents = ingest_audio(
        spark, source, options.target, options.folders, decoder, options.k
    )
    return documents.groupBy("k").count()


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a JSON export of documents into a store, or start a store from it."""
    stored = create_local_dataframe(spark, [], SCHEMAS["feature_docs"])
    if VersionedTable(spark, options.store, "documents").current():
        stored = read_documents(spark, options.store)
    merged = merge_export(stored, read_export(spark, options.export), options.store)
    return merged.groupBy("action").count()


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune the network on a store, then embed, index and suggest for every track."""
    documents = read_documents(spark, options.store)
    train_and_recommend(documents, options.target, options.seed, keep=options.keep)
    return VersionedTable(spark, options.target, "losses").read()


def _similar(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the tracks most like one, which is named by id or by catalog position."""
    request = {
        "request_id": 0,
        "track_id": options.track_id,
        "list_pos": options.position,
    }
    requests = create_local_dataframe(spark, [request], SCHEMAS["similar_requests"])
    tracks = TrackIndex(spark, options.model).table.read().drop("buckets")
    search = None if options.exact else TrackIndex(spark, options.model).search
    documents = read_documents(spark, options.store)
    answer = answer_requests(requests, tracks, documents, options.k, search)
    return answer.drop("request_id").orderBy("rank")


def _withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take tracks whose document is gone or superseded out of the index and its lists."""
    stored = read_documents(spark, options.store)
    index = TrackIndex(spark, options.model)
    index.withdraw(find_outdated_tracks(index.table.read(), stored))
    return index.summary()


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the player's listing and artist pages as JSON."""
    documents = read_documents(spark, options.store)
    publish_catalog(documents, options.target)
    return publish_listing(documents, options.target)


def _serve(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer a stream of play messages with suggestions."""
    if options.kafka:
        messages = stream_topic(spark, options.kafka, options.messages)
    else:
        messages = stream_files(spark, options.messages, "play_messages")
    lists = VersionedTable(spark, options.model, "neighbours").read()
    documents = read_documents(spark, options.store)
    await_queries(
        serve_messages(messages, lists, documents, options.target, options.interval)
    )
    return read_served_suggestions(spark, options.target)


def _follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep histories, play counts, the delivery report and personal suggestions from plays."""
    plays = stream_files(spark, options.plays, "plays")
    tracks = TrackIndex(spark, options.model).table.read().drop("buckets")
    await_queries(
        keep_personal_suggestions(
            plays, tracks, options.target, interval=options.interval
        )
        + count_plays(plays, options.target, options.interval)
        + monitor_delivery(plays, options.target, options.interval)
    )
    return explode_neighbours(
        VersionedTable(spark, options.target, "personal_suggestions").read()
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        return VersionedTable(spark, options.output, options.name).replace(result)
    return result


def _resolve_corpus(spark: SparkSession, options: Namespace) -> DataFrame | str:
    if options.table:
        return spark.read.schema(SCHEMAS["audio_files"]).parquet(options.source)
    return options.source


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="timbrel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "source": "root folder of the audio corpus",
        "store": "target folder of an ingest",
        "model": "target folder of a training run",
        "messages": "folder of Parquet message files, or a topic with --kafka",
        "plays": "folder of Parquet files of plays",
        "export": "file or folder with one JSON document per line",
        "target": "folder below which this command writes its tables",
    }

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name, help=paths[name])
        return added

    compress = command(_compress, "source", "target")
    ingest = command(_ingest, "source", "target")
    for reader in (compress, ingest):
        reader.add_argument(
            "--table", action="store_true", help="source is a table of files"
        )
        reader.add_argument(
            "--ffmpeg", action="store_true", help="handle MP3 through FFmpeg"
        )
    compress.add_argument("--kbps", type=int, default=BITRATE_KBPS)
    compress.add_argument("--tree", help="also write the files into this new folder")
    ingest.add_argument("--folders", type=int, help="only the first numbered folders")
    ingest.add_argument("-k", type=int, help="fix the width of the scores")

    command(_merge, "export", "store")

    train = command(_train, "store", "target")
    train.add_argument("--seed", type=int, default=SEED)
    train.add_argument(
        "--keep", type=int, help="use this setting, 1 to 9, instead of the best"
    )

    similar = command(_similar, "store", "model")
    similar.add_argument("--track-id", type=int)
    similar.add_argument("--position", type=int, default=0)
    similar.add_argument(
        "--exact", action="store_true", help="scan all tracks, not the index"
    )
    similar.add_argument(
        "-k", type=int, default=NEIGHBOURS, help="number of tracks to show"
    )

    command(_withdraw, "store", "model")
    command(_publish, "store", "target")

    serve = command(_serve, "messages", "store", "model", "target")
    serve.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the topic"
    )
    for stream in (serve, command(_follow, "plays", "model", "target")):
        stream.add_argument(
            "--interval", help="keep running, with batches of e.g. '10 seconds'"
        )

    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument("--output", help="write the whole result below this folder")
    return parser
