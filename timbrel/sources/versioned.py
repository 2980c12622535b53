"""Output tables with atomic commits: an interrupted write leaves the previous version readable.

Spark's ``overwrite`` mode deletes the old files before the new ones exist, and ``append`` mode
duplicates rows when a micro-batch is replayed. Each write therefore goes to a new folder and
becomes visible only once a small numbered manifest references it::

    <table>/v000003-5f1c.../part-*.parquet
    <table>/_versions/000003.json

A table supports one writer at a time. The writer deletes only folders it wrote itself, after
they have been replaced more than ``retain`` times. This bounds storage for long-running streams.
"""

import dataclasses
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from timbrel.operators.ordering import top_n_per_key

MAX_FOLDERS = 64
RETAINED_VERSIONS_KEY = "spark.timbrel.retainedStates"
_VERSION = "_version"
# Text formats would otherwise truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot: ``folders`` plus all folders of version ``earlier``, if set."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    earlier: int = 0
    key: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    file_format: str = "parquet"
    facts: dict = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored at ``<target>/<name>``.

    Writes accept ``facts``: small JSON metadata values committed together with the rows.
    ``retain`` is the number of replaced snapshots kept for slow readers. It defaults to
    ``spark.timbrel.retainedStates``, or 2 if that is unset.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        name: str,
        file_format: str = "parquet",
        retain: int | None = None,
        write_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = f"{target}/{name}"
        self.file_format = file_format
        self.write_options = {"timestampFormat": _TIMESTAMP_FORMAT} | (
            write_options or {}
        )
        self.retain = (
            int(spark.conf.get(RETAINED_VERSIONS_KEY, "2"))
            if retain is None
            else retain
        )
        self._own_states: list[list[str]] = [[]]
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        number = self._newest_number()
        return self._version(number) if number else None

    def facts(self) -> dict:
        """Return the latest commit metadata, or an empty dict if there are no commits."""
        version = self.current()
        return version.facts if version else {}

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current snapshot, using the stored schema unless ``schema`` is given."""
        version = self._committed()
        if not version.key or len(version.folders) == 1:
            return self._load(version, self._all_folders(version), schema).drop(
                _VERSION
            )
        changes = self._load(version, version.folders[1:])
        unchanged = self._load(version, version.folders[:1]).join(
            changes, version.key, "anti"
        )
        latest = top_n_per_key(changes, version.key, [desc(_VERSION)])
        merged = latest.unionByName(unchanged).drop(_VERSION)
        return merged.to(StructType.fromDDL(schema)) if schema else merged

    def last_written(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        version = self._committed()
        return self._load(version, version.folders[-1:]).drop(_VERSION)

    def replace(self, df: DataFrame, **facts) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot, read from storage."""
        self._commit(df, Version(self._newest_number()), facts)
        self._own_states.append([self._own_states[-1].pop()])
        while len(self._own_states) > self.retain + 1:
            for folder in self._own_states.pop(0):
                self._files.delete(self._hadoop_path(f"{self.path}/{folder}"), True)
        return self.read()

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and list its files in ``current.json`` for non-Spark readers."""
        snapshot = self.replace(df)
        files = sorted("/".join(path.split("/")[-2:]) for path in snapshot.inputFiles())
        self._write_json(
            self._hadoop_path(f"{self.path}/current.json"), {"files": files}, True
        )
        return snapshot

    def append(self, df: DataFrame, **facts) -> None:
        """Append ``df`` to the table."""
        base = self.current() or Version()
        if len(base.folders) >= MAX_FOLDERS:
            # Reference the previous version to keep manifests small in long-running streams.
            base = Version(base.number, earlier=base.number)
        self._commit(df, base, facts)

    def upsert(self, df: DataFrame, key: Sequence[str], **facts) -> None:
        """Upsert ``df``, which must have one row per ``key``, into the table.

        Only the changes are written. They are periodically compacted into the base data
        to bound the merge-on-read cost.
        """
        base = self.current() or Version()
        if len(base.folders) >= MAX_FOLDERS or base.earlier:
            self.replace(self.read(), **base.facts)
            base = self._committed()
        changes = df.withColumn(_VERSION, lit(base.number + 1))
        self._commit(changes, dataclasses.replace(base, key=list(key)), facts)

    def _committed(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No version of {self.path} has been committed.")
        return version

    def _load(
        self, version: Version, folders: list[str], schema: str | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        read_schema = schema or StructType.fromJson(version.schema)
        return self.spark.read.load(paths, version.file_format, read_schema)

    def _all_folders(self, version: Version) -> list[str]:
        folders = list(version.folders)
        while version.earlier:
            version = self._version(version.earlier)
            folders += version.folders
        return folders

    def _version(self, number: int) -> Version:
        stream = self._files.open(self._manifest(number))
        try:
            return Version(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _manifest(self, number: int):
        return self._hadoop_path(f"{self.path}/_versions/{number:06d}.json")

    def _newest_number(self) -> int:
        """Find the latest version number by binary search, or return 0 if there are no commits.

        Versions are consecutive, and a long-running stream writes too many manifests to list.
        """
        low, high = 0, 1
        while self._files.exists(self._manifest(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest(mid)):
                low = mid
            else:
                high = mid
        return low

    def _commit(self, df: DataFrame, base: Version, facts: dict) -> None:
        """Write ``df`` to a new folder, then commit the next version as ``base`` plus that folder."""
        number = base.number + 1
        folder = f"v{number:06d}-{uuid.uuid4().hex}"
        df.write.save(f"{self.path}/{folder}", self.file_format, **self.write_options)
        version = dataclasses.replace(
            base,
            number=number,
            folders=[*base.folders, folder],
            schema=df.schema.jsonValue(),
            file_format=self.file_format,
            facts=facts,
        )

        pending_path = self._hadoop_path(f"{self.path}/_versions/{folder}.pending")
        self._write_json(pending_path, dataclasses.asdict(version))
        manifest_path = self._manifest(number)
        if self._files.exists(manifest_path) or not self._files.rename(
            pending_path, manifest_path
        ):
            raise RuntimeError(
                f"Another writer has committed version {number} of {self.path}."
            )
        self._own_states[-1].append(folder)

    def _write_json(self, path, value: dict, overwrite: bool = False) -> None:
        stream = self._files.create(path, overwrite)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
