"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet, so they outlive the loss of any executor, cut the lineage and give Spark true sizes
for choosing between a broadcast and a shuffle.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patentloom.errors import StorageError
from patentloom.storage.files import ManagedFolder, exists, join

_open_scopes: list[list[ManagedFolder]] = []
_app_scratch_folders: dict[tuple[str, str], str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. If none is configured, only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise StorageError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patentloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a new folder under the shared scratch root."""
    folder = ManagedFolder(spark, join(get_scratch_root(spark), "patentloom"), purpose)
    if _open_scopes:
        _open_scopes[-1].append(folder)
    return folder


def get_app_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return this application's scratch folder for ``purpose``, reusing it until a scratch scope deletes it."""
    cache_key = spark.sparkContext.applicationId, purpose
    if cache_key not in _app_scratch_folders or not exists(
        spark, _app_scratch_folders[cache_key]
    ):
        _app_scratch_folders[cache_key] = create_scratch_folder(spark, purpose).path
    return _app_scratch_folders[cache_key]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this process created within the scope.

    Wrap the whole application in it, because DataFrames created inside may still read from those folders.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for folder in _open_scopes.pop():
            folder.remove()


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to zstd, which compresses ids and text well."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


class Snapshot:
    """A DataFrame materialized once in scratch storage. ``figures`` holds the metrics observed during the write.

    ``rows`` is read back through the ``reader`` session, which defaults to the session of the input DataFrame.
    """

    def __init__(
        self, rows: DataFrame, reader: SparkSession | None = None, **metrics: Column
    ):
        spark = reader or rows.sparkSession
        self._folder = create_scratch_folder(spark, "snapshot")
        self.path = join(self._folder.path, "rows")
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.parquet(self.path, compression=parquet_codec(spark))
        self.figures = observation.get if metrics else {}
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def release(self) -> None:
        """Delete the snapshot's files. Call this only when ``rows`` will not be read again."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    return Snapshot(rows).rows
