"""Key constraint checks for stored tables and batches of new links. Violations are reported, not rejected."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import union_all
from patentloom.operators.probes import KeyFilter
from patentloom.placeholders import UNKNOWN_ID
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Revision, Store
from patentloom.warehouse.schema import load_relations

log = logging.getLogger(__name__)

VIOLATIONS_TABLE = "key_findings"
_VIOLATIONS_SCHEMA = "version long, link_table string, column_name string, missing_id string, link_rows long"


def count_unmatched_keys(
    df: DataFrame, column: str, reference_ids: DataFrame
) -> DataFrame:
    """Return ``missing_id, link_rows`` for each value of ``column`` not in ``reference_ids``. Nulls never match."""
    key_counts = df.groupBy(F.col(column).alias("missing_id")).agg(
        F.count("*").alias("link_rows")
    )
    return key_counts.join(
        reference_ids.toDF("missing_id").distinct(), "missing_id", "left_anti"
    )


def find_foreign_key_violations(
    store: Store | Revision, table: str, new_rows: DataFrame
) -> dict[str, DataFrame]:
    """Run :func:`count_unmatched_keys` on ``new_rows`` for each foreign key of ``table`` whose parent table exists.

    Reads of the parent tables are pruned to the data that may contain the referenced keys.
    """
    relations, violations = load_relations(store), {}
    for column, parent_table in relations[table].foreign_keys.items():
        if parent_table in store:
            primary_key = relations[parent_table].primary_key
            parent_rows = store.read(
                parent_table,
                partial(KeyFilter(new_rows, column).narrow, column=primary_key),
            )
            violations[column] = count_unmatched_keys(
                new_rows, column, parent_rows.select(primary_key)
            )
    return violations


def record_key_violations(
    revision: Revision, links_by_table: dict[str, DataFrame]
) -> None:
    """Check the foreign keys of the links a revision adds, and record any violations in the same revision."""
    version = F.lit(revision.version).cast("long").alias("version")
    violation_dfs = [
        df.select(
            version,
            F.lit(table).alias("link_table"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for table, links in links_by_table.items()
        for column, df in find_foreign_key_violations(revision, table, links).items()
    ]
    if not violation_dfs:
        return
    violations = Snapshot(
        union_all(violation_dfs),
        ids=F.count("*"),
        real_ids=F.count_if(F.col("missing_id") != UNKNOWN_ID),
    )
    if violations.figures["ids"]:
        revision.append(VIOLATIONS_TABLE, violations.rows)
    if count := violations.figures["real_ids"]:
        log.warning(
            "Added links name %d ids that %s lacks; see its table %s.",
            count,
            revision.root,
            VIOLATIONS_TABLE,
        )
    violations.release()


def read_key_violations(store: Store) -> DataFrame:
    """Read all ``version, link_table, column_name, missing_id, link_rows`` rows from :func:`record_key_violations`."""
    return (
        store.read(VIOLATIONS_TABLE)
        if VIOLATIONS_TABLE in store
        else store.spark.createDataFrame([], _VIOLATIONS_SCHEMA)
    )
