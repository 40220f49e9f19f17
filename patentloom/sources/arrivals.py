"""Incremental ingestion of dump files, parsing each file exactly once.

Files are parsed in batches. Each batch's folder holds its rows and a manifest of its files and is published atomically,
so an interruption never skips or duplicates a file. Files are identified by their path relative to the source folder.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import StorageError
from patentloom.sources.scan import Dump
from patentloom.storage import files

# Maximum number of file paths the driver passes to the parser per batch.
FILES_PER_GROUP = 10_000
_GROUP_GLOB = "arrival-*"
_SCHEME_AND_HOST = r"\A[^/]*(//[^/]*)?"


class IncrementalSource:
    """Tracks the files at or under ``name`` in a source folder and which have been parsed into ``parsed_dir``."""

    def __init__(
        self, spark: SparkSession, source_dir: str, name: str, parsed_dir: str
    ):
        self._spark, self._parsed_dir = spark, parsed_dir
        self.rows_pattern = files.join(parsed_dir, _GROUP_GLOB, "rows")
        root = F.regexp_replace(
            F.lit(files.join(files.qualify_path(spark, source_dir), "")),
            _SCHEME_AND_HOST,
            "",
        )
        rel_path = F.substr(
            F.regexp_replace("path", _SCHEME_AND_HOST, ""), F.length(root) + 1
        )
        self._listing = files.list_files(spark, [files.join(source_dir, name)]).select(
            rel_path.alias("file"), "path"
        )

    def waiting(self) -> DataFrame:
        """Return the unparsed files as ``file`` (relative to the source folder) and the full ``path``."""
        pattern = files.join(_GROUP_GLOB, "files")
        num_batches, num_manifests = (
            len(files.list_names(self._spark, self._parsed_dir, glob))
            for glob in (_GROUP_GLOB, pattern)
        )
        if num_manifests < num_batches:
            raise StorageError(
                f"{self._parsed_dir} has an older format; start this stream in a new output folder."
            )
        if not num_manifests:
            return self._listing
        parsed_files = self._spark.read.schema("file string").parquet(
            files.join(self._parsed_dir, pattern)
        )
        return self._listing.join(parsed_files, "file", "left_anti")

    def parse_new(self, load: Callable[[list[str]], Dump]) -> None:
        """Parse all pending files by passing their paths to ``load`` in batches."""
        while batch := self.waiting().orderBy("file").take(FILES_PER_GROUP):
            dump = load([files.escape_glob(row["path"]) for row in batch])
            staging = files.ManagedFolder(self._spark, self._parsed_dir, "parsing")
            try:
                dump.rows.write.parquet(files.join(staging.path, "group", "rows"))
                manifest = self._spark.createDataFrame(
                    batch, self._listing.schema
                ).select("file")
                manifest.coalesce(1).write.parquet(
                    files.join(staging.path, "group", "files")
                )
                staging.publish(
                    "group",
                    files.join(self._parsed_dir, _GROUP_GLOB.replace("*", uuid4().hex)),
                )
            finally:
                staging.remove()
                dump.release()
