"""A versioned output folder whose tables and files are committed atomically.

Each run writes to its own version folder and commits by creating that version's manifest, which lists the Parquet
folders of every table. Only one writer can create the manifest, and readers use the latest one. As a result, an
interrupted run is invisible to readers, a retry creates no duplicates, and overwriting a table never deletes files
that are still being read.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.errors import ConflictError, StorageError
from patentloom.functions.missing import quoted
from patentloom.operators.joins import anti_join_clauses
from patentloom.storage import files
from patentloom.storage.scratch import parquet_codec, create_scratch_folder

_MANIFEST_GLOB = "v" + "[0-9]" * 8 + ".json"
_VERSION_FOLDER_GLOB = "v" + "[0-9]" * 8 + "-*"
_VERSION = "_version"
_EMPTY_MANIFEST = {
    "version": 0,
    "identity": "empty",
    "tables": {},
    "files": {},
    "notes": {},
}

# At this count, change sets are compacted into one to keep reads cheap. The base layer is never rewritten.
MAX_CHANGE_SETS = 32
# Small row groups and pages let a reader skip most of a sorted file.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2000,
}


class _ManifestContents:
    """Read access to the tables, files and metadata listed in a manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = str(root)
        self._manifest = manifest

    @property
    def version(self) -> int:
        """The version number, incremented by each commit."""
        return self._manifest["version"]

    @property
    def identity(self) -> str:
        """An identifier for this version that is unique across all stores."""
        return self._manifest["identity"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata values that are committed together with the tables."""
        return self._manifest["notes"]

    def __contains__(self, table_name: str) -> bool:
        return table_name in self._manifest["tables"]

    def path(self, name: str) -> str:
        """Return the current path of the named export or document."""
        return files.join(self.root, self._manifest["files"][name])

    def paths(self) -> dict[str, str]:
        """Return the current path of each export, document and table. Table paths cover only the base layer."""
        base_paths = {
            name: table["base"] for name, table in self._manifest["tables"].items()
        }
        return {
            name: files.join(self.root, path)
            for name, path in (base_paths | self._manifest["files"]).items()
        }

    def layers(self, name: str) -> tuple[str, dict[str, tuple[StructType, list[str]]]]:
        """Return a table's merge-on-read SQL template, along with the schema and folders of each layer.

        The template refers to the layers as ``{base}``, ``{changes}`` and ``{removals}``.
        """
        if "removals" not in (table := self._manifest["tables"].get(name, {})):
            raise StorageError(
                f"{self.root} holds no table named {name!r}, or one in an older format; build it anew."
            )
        schema = StructType.fromJson(table["schema"])
        layers = {"base": (schema, [files.join(self.root, table["base"])])}
        for layer, columns in (("changes", schema.names), ("removals", table["key"])):
            if folders := [files.join(self.root, folder) for folder in table[layer]]:
                layers[layer] = (
                    StructType([schema[column] for column in columns]).add(
                        _VERSION, "long"
                    ),
                    folders,
                )
        select = f"SELECT {', '.join(map(quoted, schema.names))}"
        union_changes = (
            f"UNION ALL {select}, {_VERSION} FROM {{changes}}"
            if table["changes"]
            else ""
        )
        is_newer = f"other.{_VERSION} > kept.{_VERSION}"
        anti_join = (
            anti_join_clauses("kept", "{removals}", table["key"], is_newer)
            if table["removals"]
            else ""
        )
        return (
            f"{select} FROM ({select}, 0L AS {_VERSION} FROM {{base}} {union_changes}) kept {anti_join}",
            layers,
        )

    def read(
        self,
        name: str,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows of a table. ``key_filter`` filters each layer on a key column."""
        query, layers = self.layers(name)
        scans = {
            layer: key_filter(self._scan(*scan_args))
            for layer, scan_args in layers.items()
        }
        return self.spark.sql(query, **scans) if len(scans) > 1 else scans["base"]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.names)


class Revision(_ManifestContents):
    """The next, uncommitted version of a store. It can read its own writes."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, manifest)
        self.folder = files.ManagedFolder(spark, root, f"v{self.version:08d}")
        manifest["identity"] = self.folder.name

    def new_path(self, name: str) -> str:
        """Register an export or document, replacing any of the same name, and return the path to write it to."""
        self._manifest["files"][name] = files.join(self.folder.name, name)
        return self.path(name)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``. Later upserts match on ``key``."""
        layers = {
            "base": self._write(name, rows, partition_by),
            "changes": [],
            "removals": [],
        }
        self._manifest["tables"][name] = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            **layers,
        }

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.upsert(name, rows, ())

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Insert ``rows``, replacing all stored rows that match their keys, or that match ``delete_keys`` if given."""
        if name not in self:
            return self.replace(name, rows, key)
        table = self._manifest["tables"][name]
        version = F.lit(self.version).cast("long").alias(_VERSION)
        if key and table["key"] != list(key):
            raise StorageError(
                f"The table {name!r} has the key {table['key']}, not {key}."
            )
        stored_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromJson(table["schema"])
        }
        if missing_columns := stored_dtypes - set(rows.dtypes):
            raise StorageError(
                f"New rows for the table {name!r} lack its columns {sorted(missing_columns)}."
            )
        table["schema"] = rows.schema.jsonValue()
        table["changes"].append(
            changes_path := self._write(f"{name}.changes", rows.select("*", version))
        )
        if key:
            keys_path = (
                changes_path
                if delete_keys is None
                else self._write(f"{name}.removals", delete_keys.select(*key, version))
            )
            table["removals"].append(keys_path)
        # Append-only change sets are compacted only once. If rows may have been replaced, all are compacted together.
        num_pending = sum(
            bool(table["removals"]) or folder.endswith(".changes")
            for folder in table["changes"]
        )
        if num_pending >= MAX_CHANGE_SETS:
            query, layers = self.layers(name)
            scans = {
                layer: self._scan(schema, folders[-num_pending:])
                for layer, (schema, folders) in layers.items()
            }
            compacted = self.spark.sql(
                query, **scans | {"base": scans["base"].limit(0)}
            )
            compacted = (
                compacted.orderBy(*table["key"], F.spark_partition_id())
                if table["key"]
                else compacted
            )
            table["changes"][-num_pending:] = [
                self._write(f"{name}.folded", compacted.select("*", version))
            ]
            if table["removals"]:
                tombstones = (
                    scans["removals"]
                    .select(*table["key"], version)
                    .distinct()
                    .orderBy(*table["key"])
                )
                table["removals"] = [self._write(f"{name}.folded-removals", tombstones)]

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        writer = rows.write.options(
            **_PARQUET_OPTIONS, compression=parquet_codec(self.spark)
        )
        writer.partitionBy(*partition_by).parquet(files.join(self.folder.path, name))
        return files.join(self.folder.name, name)


class Store(_ManifestContents):
    """The latest committed version under ``root`` (a new scratch folder if None). Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root or create_scratch_folder(spark, "output").path, {})
        latest = [
            files.join(self.root, name)
            for name in files.list_names(spark, self.root, _MANIFEST_GLOB)[-1:]
        ]
        self._manifest = (
            json.loads(files.read_text(spark, *latest))
            if latest
            else deepcopy(_EMPTY_MANIFEST)
        )

    @contextmanager
    def revise(self, from_scratch: bool = False) -> Iterator[Revision]:
        """Open a transaction for the next version, starting from the current contents, or empty if ``from_scratch``.

        The revision is committed when the block exits. If the block raises, the files it wrote are deleted.
        """
        manifest = deepcopy(_EMPTY_MANIFEST if from_scratch else self._manifest) | {
            "version": self.version + 1
        }
        revision = Revision(self.spark, self.root, manifest)
        try:
            yield revision
        except BaseException:
            revision.folder.remove()
            raise
        try:
            files.write_text(
                self.spark,
                files.join(self.root, f"v{revision.version:08d}.json"),
                json.dumps(manifest),
            )
        except FileExistsError:
            revision.folder.remove()
            raise ConflictError(
                f"Another job changed {self.root} meanwhile; run this one again."
            ) from None
        self._manifest = manifest

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier or killed runs, for a retention policy to expire."""
        active_paths = [self.identity, *self._manifest["files"].values()]
        for table in self._manifest["tables"].values():
            active_paths += [table["base"], *table["changes"], *table["removals"]]
        in_use = {path.split("/")[0] for path in active_paths}
        unused = (
            name
            for name in files.list_names(self.spark, self.root, _VERSION_FOLDER_GLOB)
            if name not in in_use
        )
        return [
            files.join(self.root, name)
            for name in unused
            if name < f"v{self.version + 1:08d}"
        ]
