"""Run one corpus operator from Parquet to Parquet: ``python -m timbrel.llm <command> ...``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from timbrel.llm.chat import format_conversations
from timbrel.llm.decontamination import remove_contaminated
from timbrel.llm.jaccard_join import jaccard_components
from timbrel.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from timbrel.llm.sharding import shuffle_into_shards, write_shards
from timbrel.llm.simhash import fingerprint_documents, find_near_fingerprints
from timbrel.llm.substring_dedup import remove_repeated_passages
from timbrel.llm.suffix_dedup import remove_repeated_bytes
from timbrel.llm.token_counts import count_tokens
from timbrel.llm.toxicity import score_toxicity, train_toxicity
from timbrel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Read the source, run the selected command and write its result to a new directory."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.run(spark.read.parquet(options.source), options)


def _toxicity(docs: DataFrame, options: Namespace) -> None:
    """Learn from labelled documents, then score all and locate their offending sentences."""
    model = train_toxicity(docs, docs.sparkSession.read.parquet(options.labels))
    score_toxicity(docs, model).write.parquet(options.target)


def _count(docs: DataFrame, options: Namespace) -> None:
    """Count every document's bytes and tokens."""
    count_tokens(docs, options.tokenizer).write.parquet(options.target)


def _dedup_bytes(docs: DataFrame, options: Namespace) -> None:
    """Remove all later occurrences of long byte strings."""
    remove_repeated_bytes(docs, options.min_bytes).write.parquet(options.target)


def _dedup_passages(docs: DataFrame, options: Namespace) -> None:
    """Remove the passages that earlier documents hold."""
    remove_repeated_passages(docs, options.min_words).write.parquet(options.target)


def _group(docs: DataFrame, options: Namespace) -> None:
    """Group near duplicates by the Jaccard similarity of their shingles."""
    jaccard_components(docs, options.words, options.threshold).write.parquet(
        options.target
    )


def _fingerprint(docs: DataFrame, options: Namespace) -> None:
    """Write the tables fingerprints and classes, with the classes near each one."""
    fingerprint_documents(docs).write.parquet(f"{options.target}/fingerprints")
    fingerprints = docs.sparkSession.read.parquet(f"{options.target}/fingerprints")
    find_near_fingerprints(fingerprints, options.radius).write.parquet(
        f"{options.target}/classes"
    )


def _decontaminate(docs: DataFrame, options: Namespace) -> None:
    """Drop the documents that hold too much of a benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    remove_contaminated(docs, benchmark).write.parquet(options.target)


def _pack(docs: DataFrame, options: Namespace) -> None:
    """Tokenize documents and pack them into sequences of token ids."""
    pieces = tokenize_into_pieces(
        docs, options.tokenizer, options.tokens, options.end_id
    )
    assemble_sequences(pack_pieces(pieces, options.tokens).placements).write.parquet(
        options.target
    )


def _shard(rows: DataFrame, options: Namespace) -> None:
    """Shuffle any rows uniformly into shards of equal size."""
    write_shards(
        shuffle_into_shards(rows, options.shards, options.seed), options.target
    )


def _chat(turns: DataFrame, options: Namespace) -> None:
    """Repair the roles of conversations and render them."""
    format_conversations(turns).write.parquet(options.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="timbrel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: Callable, *inputs: str, **defaults: float) -> None:
        command = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"), help=handler.__doc__
        )
        command.set_defaults(run=handler)
        for name in ("source", *inputs, "target"):
            command.add_argument(name, help=f"path of the {name}")
        for name, value in defaults.items():
            flag = f"--{name.replace('_', '-')}"
            command.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )

    add_command(_toxicity, "labels")
    add_command(_count, "tokenizer")
    add_command(_dedup_bytes, min_bytes=100)
    add_command(_dedup_passages, min_words=50)
    add_command(_group, words=5, threshold=0.8)
    add_command(_fingerprint, radius=3)
    add_command(_decontaminate, "benchmark")
    add_command(_pack, "tokenizer", tokens=4096, end_id=1)
    add_command(_shard, shards=40, seed=0)
    add_command(_chat)
    return parser


if __name__ == "__main__":
    main()
