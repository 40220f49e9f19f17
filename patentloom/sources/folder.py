"""Read raw sources from a folder and map their columns to the library's canonical names."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.functions.missing import NULL_MARKERS, null_if_missing, quoted
from patentloom.session import run_concurrently
from patentloom.sources.arrivals import IncrementalSource
from patentloom.sources.dumps import read_dump_columns
from patentloom.sources.landing import ARCHIVE_SUFFIX, unpack_archive
from patentloom.sources.layouts import ASSIGNEES, RELEASE_PREFIX, Field, Source
from patentloom.sources.scan import load_dump
from patentloom.storage import files
from patentloom.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_PARQUET_SUFFIX = ".parquet"

# Maximum input size per micro-batch, so that a backlog is processed in restartable steps.
_BYTES_PER_BATCH = 256 << 30


class SourceFolder:
    """Reads each source from its Parquet table, TSV dump or zipped dump, in that order of preference.

    Sources listed in ``without`` are treated as absent. Override ``missing_marks`` to change which values become
    null, e.g. to preserve Namibia's country code 'NA'.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        without: Iterable[Source] = (),
        missing_marks: Iterable[str] = NULL_MARKERS,
    ):
        self.spark = spark
        self.folder = str(folder)
        self._without = frozenset(without)
        self._missing_marks = tuple(missing_marks)
        self._holds = cache(lambda name: files.exists(spark, files.join(folder, name)))
        self._table = cache(lambda path: spark.read.parquet(path))
        self._unpacked: dict[str, str] = {}
        self._selected: dict[Source, DataFrame] = {}
        self._cleanups: list[Callable[[], None]] = []

    def has(self, source: Source) -> bool:
        """Return whether the source exists in the folder in any supported format."""
        return self._find(source) is not None

    def read(self, source: Source) -> DataFrame:
        """Read the source's fields, converting null markers to null."""
        return self._without_marks(self.read_verbatim(source), source)

    def read_optional(self, source: Source) -> DataFrame | None:
        """Like :meth:`read`, but log a warning and return None if the source is absent."""
        if self.has(source):
            return self.read(source)
        log.warning(
            "The optional source %s is absent from %s; going on with defaults.",
            source.table,
            self.folder,
        )
        return None

    def read_verbatim(self, source: Source) -> DataFrame:
        """Read the source's fields without converting null markers. Memoized, so a dump is parsed only once."""
        if source not in self._selected:
            path = self._path(source)
            if path.endswith(_PARQUET_SUFFIX):
                self._selected[source] = _select_and_cast(
                    self._table(path), self._resolve(source)
                )
            else:
                self._selected[source] = self._load_dump(path, source)
        return self._selected[source]

    def read_all_columns(self, source: Source) -> DataFrame:
        """Read every column of the source as a string, preserving the original names and values."""
        fields = tuple(map(Field, self.columns(source)))
        return self.read_verbatim(
            replace(source, fields=fields, tells_absent_from_empty=True)
        )

    def read_releases(self) -> tuple[DataFrame, list[str]]:
        """Return the assignees with one company id column per release, and those column names, oldest first."""
        release_columns = sorted(
            name for name in self.columns(ASSIGNEES) if name.startswith(RELEASE_PREFIX)
        )
        return (
            self.read(ASSIGNEES.with_fields(*map(Field, release_columns))),
            release_columns,
        )

    def stream(
        self, source: Source, files_per_batch: int | None, state_dir: str
    ) -> DataFrame:
        """Like :meth:`read`, but stream the existing and newly arriving files in the source's folder.

        TSV files and archives are first parsed into ``state_dir``, in parallel and once per file, so that folder
        must be retained for as long as the stream's checkpoint.
        """
        name = self._require(source)
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
        )
        if name.endswith(_PARQUET_SUFFIX):
            # As a glob pattern, the name matches either a single file or a folder of files.
            columns, pattern = self._resolve(source), files.join(
                self.folder, "{" + name + "}"
            )
        else:
            incremental = IncrementalSource(
                self.spark,
                self.folder,
                name,
                files.join(state_dir, "parsed", source.table),
            )
            is_zipped = name.endswith(ARCHIVE_SUFFIX)
            incremental.parse_new(
                lambda paths: load_dump(
                    self.spark, self._path(source) if is_zipped else paths, source
                )
            )
            columns, pattern = {
                field: field.name for field in source.fields
            }, incremental.rows_pattern
        schema = ", ".join(
            f"{quoted(column)} {field.type}"
            for field, column in columns.items()
            if column
        )
        stream_df = (
            self.spark.readStream.options(**rate_limit).schema(schema).parquet(pattern)
        )
        return self._without_marks(_select_and_cast(stream_df, columns), source)

    def fingerprint(self, sources: Iterable[Source]) -> str:
        """Return a hash of the null markers and the path, size and modification time of each source file."""
        names = sorted(filter(None, {self._find(source) for source in sources}))
        files_df = files.list_files(
            self.spark, [files.join(self.folder, name) for name in names]
        )
        null_markers = F.lit(json.dumps(self._missing_marks))
        (checksum,) = files_df.agg(
            F.bit_xor(F.xxhash64(null_markers, *files_df.columns))
        ).first()
        return f"{(checksum or 0) % 2**64:016x}"

    def columns(self, source: Source) -> list[str]:
        """Return the source's original column names."""
        path = self._path(source)
        return (
            self._table(path).columns
            if path.endswith(_PARQUET_SUFFIX)
            else read_dump_columns(self.spark, path)
        )

    def preload(
        self, required: Iterable[Source], optional: Iterable[Source] = ()
    ) -> None:
        """Load several sources concurrently. Fails before parsing any of them if a required source is missing."""
        sources = [*required, *filter(self.has, optional)]
        for source in sources:
            self._require(source)
        run_concurrently(
            self.spark, *(partial(self.read_verbatim, source) for source in sources)
        )

    def close(self) -> None:
        """Remove the unpacked and parsed copies of dumps. DataFrames read from them are unusable afterwards."""
        while self._cleanups:
            self._cleanups.pop()()
        self._selected.clear()
        self._unpacked.clear()

    def _find(self, source: Source) -> str | None:
        names = () if source in self._without else _candidate_file_names(source)
        return next((name for name in names if self._holds(name)), None)

    def _require(self, source: Source) -> str:
        if name := self._find(source):
            return name
        raise SourceError(
            f"A required source is missing: {self.folder} has none of {', '.join(_candidate_file_names(source))}."
        )

    def _path(self, source: Source) -> str:
        name = self._require(source)
        path = files.join(self.folder, name)
        if name.endswith(ARCHIVE_SUFFIX) and path not in self._unpacked:
            target = create_scratch_folder(self.spark, "unpacked")
            self._cleanups.append(target.remove)
            self._unpacked[path] = unpack_archive(
                self.spark, path, name.removesuffix(ARCHIVE_SUFFIX), target.path
            )
        return self._unpacked.get(path, path)

    def _resolve(self, source: Source) -> dict[Field, str | None]:
        source_columns = self.columns(source)
        column_mapping = {field: field.pick(source_columns) for field in source.fields}
        for field in (field for field, name in column_mapping.items() if name is None):
            message = f"{source.table} in {self.folder} has no column for {field.name} ({field.accepted})"
            if field.required:
                raise SourceError(f"{message}.")
            log.warning("%s; going on with defaults.", message)
        return column_mapping

    def _without_marks(self, df: DataFrame, source: Source) -> DataFrame:
        string_columns = [
            field.name for field in source.fields if field.type == "string"
        ]
        return df.withColumns(
            {
                name: null_if_missing(name, self._missing_marks)
                for name in string_columns
            }
        )

    def _load_dump(self, path: str, source: Source) -> DataFrame:
        dump = load_dump(self.spark, path, source)
        self._cleanups.append(dump.release)
        if dump.is_empty and any(field.required for field in source.fields):
            raise SourceError(f"{path} is refused: it has no header.")
        return dump.rows


def _candidate_file_names(source: Source) -> list[str]:
    return [
        source.table + _PARQUET_SUFFIX,
        *(dump + suffix for dump in source.dumps for suffix in ("", ARCHIVE_SUFFIX)),
    ]


def _select_and_cast(
    df: DataFrame, column_mapping: dict[Field, str | None]
) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name else 'NULL'} AS {field.type}) AS {quoted(field.name)}"
            for field, name in column_mapping.items()
        )
    )
