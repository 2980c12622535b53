"""Read and write the audio corpus, stored as a table of files or as a folder tree.

Both forms are exposed as a DataFrame with ``file_name``, ``modified_at`` and ``size_bytes``.
A table holds the content in ``file_bytes``, while a tree has a ``root`` column that tasks use
to open each file. Filters and joins on a tree therefore run on the file listing, and only
matching files are read. Batch reads avoid Spark's ``binaryFile`` source because it skips
empty files and names that start with a dot or an underscore.
"""

import os
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    regexp_substr,
    substr,
    substring_index,
    when,
)

from timbrel.session import arrow_schema, checkpoint, create_local_dataframe
from timbrel.sources.schemas import FILE_LISTING_SCHEMA
from timbrel.sources.tables import with_batch_limit

AUDIO_SUFFIXES = ("mp3", "wav")
CONTENT_COLUMNS = ("file_bytes", "root")
FILE_KEY_COLUMNS = ("file_name", "modified_at", "size_bytes")
BYTES_PER_TASK = 256 << 20
FOLDERS_PER_TASK = 256
_ENTRY_SCHEMA = f"{FILE_LISTING_SCHEMA}, is_folder boolean"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_URI_PREFIX_PATTERN = r"\A\w+:(//[^/]*)?"


def open_corpus(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """List the files under ``source`` if it is a path; return a DataFrame unchanged."""
    return read_folder(spark, source) if isinstance(source, str) else source


def audio_files(
    files: DataFrame,
    suffixes: Sequence[str] = AUDIO_SUFFIXES,
    folders: int | None = None,
) -> DataFrame:
    """Filter to files with one of the case-sensitive ``suffixes``, at any depth.

    If ``folders`` is set, keep only files under the numbered folders ``000`` to ``folders - 1``.
    """
    conditions = [col("file_name").endswith(f".{suffix}") for suffix in suffixes]
    audio = files.filter(reduce(lambda acc, condition: acc | condition, conditions))
    return audio if folders is None else audio.filter(extract_folder_number() < folders)


def select_audio_metadata(files: DataFrame) -> DataFrame:
    """Select each audio file's name, top folder, suffix, size and mtime without reading it."""
    suffix = substring_index("file_name", ".", -1).alias("suffix")
    columns = (
        "file_name",
        extract_top_folder().alias("folder"),
        suffix,
        "size_bytes",
        "modified_at",
    )
    return audio_files(files).select(*columns)


def extract_top_folder() -> Column:
    """Extract the top-level folder from ``file_name``, or null for a file in the root."""
    return when(col("file_name").contains("/"), substring_index("file_name", "/", 1))


def extract_folder_number() -> Column:
    """Parse the top-level folder name as an integer; null unless it is exactly three digits."""
    return regexp_substr("file_name", lit(r"\A[0-9]{3}(?=/)")).cast("int")


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, a path or URI accessible to all executors.

    Each level of the tree is listed in parallel. The result is repartitioned so that each task
    reads about ``BYTES_PER_TASK``, regardless of the folder layout.
    """
    root = _to_absolute_path(root)
    schema = arrow_schema(_ENTRY_SCHEMA)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            for folder in batch["file_name"].to_pylist():
                entries = [
                    (
                        entry.path,
                        entry.mtime,
                        entry.size,
                        entry.type == fs.FileType.Directory,
                    )
                    for entry in filesystem.get_file_info(fs.FileSelector(folder))
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(schema))
                )

    parallelism = spark.sparkContext.defaultParallelism
    pending = create_local_dataframe(spark, [{"file_name": ""}], "file_name string")
    levels, n_pending, total_bytes = [], 1, 0
    while n_pending:
        n_tasks = max(min(n_pending, parallelism), n_pending // FOLDERS_PER_TASK)
        level = checkpoint(
            pending.repartition(n_tasks).mapInArrow(list_folders, _ENTRY_SCHEMA)
        )
        n_pending, n_bytes = level.agg(
            count_if("is_folder"), F.sum("size_bytes")
        ).first()
        total_bytes += n_bytes or 0
        levels.append(level.filter(~col("is_folder")))
        pending = level.filter("is_folder").select("file_name")
    files = reduce(DataFrame.unionByName, levels).select(
        *FILE_KEY_COLUMNS, lit(root).alias("root")
    )
    return files.repartition(
        max(parallelism, total_bytes // BYTES_PER_TASK), "file_name"
    )


def stream_folder(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read files arriving under ``root`` as a streaming DataFrame.

    Unlike the batch reader, this uses ``binaryFile``. A file can therefore be uploaded under a
    dot-prefixed name and is only picked up once it is renamed.
    """
    root = _to_absolute_path(root)
    files = spark.readStream.load(
        root,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup="true",
        **with_batch_limit(options),
    )
    prefix = re.sub(_URI_PREFIX_PATTERN, "", root).rstrip("/") + "/"
    return files.select(
        substr(regexp_replace("path", _URI_PREFIX_PATTERN, ""), lit(len(prefix) + 1)),
        "modificationTime",
        "length",
        "content",
    ).toDF(*FILE_KEY_COLUMNS, "file_bytes")


def write_folder(files: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` to ``<root>/<file_name>``. ``root`` must be new or empty."""
    root = _to_absolute_path(root)
    if open_filesystem(root).get_file_info(fs.FileSelector("", allow_not_found=True)):
        raise FileExistsError(f"{root} is not empty.")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                path = PurePosixPath(name)
                if path.is_absolute() or ".." in path.parts:
                    raise ValueError(
                        f"The name {name!r} leads out of the target folder."
                    )
                filesystem.base_fs.create_dir(
                    str(PurePosixPath(filesystem.base_path, path.parent))
                )
                with filesystem.open_output_stream(name, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    files.select("file_name", "file_bytes").mapInArrow(
        write_files, "file_name string"
    ).count()


def open_filesystem(root: str) -> fs.SubTreeFileSystem:
    """Return a filesystem that resolves paths relative to ``root``."""
    base_fs, path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, base_fs)


def contents(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """Lazily yield each file's bytes, or None if a listed file is missing or access is denied."""
    if "file_bytes" in batch.schema.names:
        yield from (content.as_py() for content in batch["file_bytes"])
        return
    filesystems = {
        root: open_filesystem(root) for root in batch["root"].unique().to_pylist()
    }
    for root, name in zip(batch["root"].to_pylist(), batch["file_name"].to_pylist()):
        try:
            with filesystems[root].open_input_file(name) as stream:
                content = stream.read()
        except (FileNotFoundError, PermissionError):
            content = None
        yield content


def _to_absolute_path(root: str) -> str:
    return root if re.match(_URI_PREFIX_PATTERN, root) else os.path.abspath(root)
