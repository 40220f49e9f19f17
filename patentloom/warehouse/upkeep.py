"""Compact a warehouse modified by merges and streams back into the layout of a fresh build.

Change sets are stored next to a table, outside its year partitions, so every reader has to open them and filter out
the rows they replace (merge-on-read). Compaction does that work once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patentloom.errors import StorageError
from patentloom.session import run_concurrently
from patentloom.storage import files
from patentloom.storage.store import Revision, Store
from patentloom.warehouse import build
from patentloom.warehouse.schema import load_relations

_DIMENSIONS = {"inventors": build.inventors_table, "companies": build.companies_table}
_REPORT_SCHEMA = "table_name string, change_sets int, base_bytes long, change_bytes long, rewritten boolean"


def _get_compaction_stats(
    store: Store, name: str, min_share: float
) -> tuple[str, int, int, int, bool]:
    folders = {layer: paths for layer, (_, paths) in store.layers(name)[1].items()}
    changes = folders.get("changes", [])
    get_size = partial(files.size, store.spark)
    base_bytes = get_size(*folders["base"])
    change_bytes = sum(map(get_size, {*changes, *folders.get("removals", [])}))
    return (
        name,
        len(changes),
        base_bytes,
        change_bytes,
        bool(changes) and change_bytes >= min_share * base_bytes,
    )


def _compact_table(revision: Revision, name: str) -> None:
    table = _DIMENSIONS.get(name, partial(build.by_year_table, name))(
        revision.read(name)
    )
    table.write(revision, export=build.EXPORTS.get(name) in revision.paths())
    if name == "patents":
        build.note_leading_patents(revision, revision.read(name))


def warehouse_compact(
    spark: SparkSession, warehouse_dir: str, min_share: float = 0.1
) -> DataFrame:
    """Compact the change sets from merges and streams into their tables' year partitions and sorted files.

    A table is rewritten only once its change sets reach ``min_share`` of its base size in bytes, so this can be
    scheduled at any frequency. Its rows are unchanged, its CSV export is refreshed, and streams resume where they left
    off. All tables are committed atomically. Returns each table's statistics and whether it was ``rewritten``.
    """
    store = Store(spark, warehouse_dir)
    if not (tables := [name for name in load_relations(store) if name in store]):
        raise StorageError(
            f"{warehouse_dir} holds no stored warehouse; build one first."
        )
    stats = [_get_compaction_stats(store, name, min_share) for name in tables]
    if tables_to_compact := [
        name for name, *_, needs_compaction in stats if needs_compaction
    ]:
        with store.revise() as revision:
            run_concurrently(
                spark,
                *(
                    partial(_compact_table, revision, name)
                    for name in tables_to_compact
                ),
            )
    return spark.createDataFrame(stats, _REPORT_SCHEMA)
