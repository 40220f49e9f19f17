"""State tables that streaming jobs maintain across micro-batches.

The tables are sorted by key, and each batch looks up only its own keys. A small batch therefore reads just a few
Parquet pages per change set, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.probes import KeyFilter
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Revision
from patentloom.warehouse.build import Table


def read_matching_rows(
    revision: Revision, table_name: str, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the stored rows whose key occurs in ``batch``. The first key column must be a string; nulls never match."""
    candidates = revision.read(table_name, KeyFilter(batch, key[0]).narrow)
    return skew_join(candidates, batch.select(*key).distinct(), key, "left_semi")


def increment_counts(
    revision: Revision, table_name: str, increments: DataFrame, key: Sequence[str]
) -> None:
    """Add the non-key columns of ``increments``, which must have one row per key, to the stored totals."""
    if table_name not in revision:
        return Table(table_name, increments, key, is_sorted=True).write(revision)
    deltas = Snapshot(increments)
    sums = (
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in key
    )
    totals = (
        read_matching_rows(revision, table_name, deltas.rows, key)
        .unionByName(deltas.rows)
        .groupBy(*key)
        .agg(*sums)
    )
    Table(table_name, totals, key, is_sorted=True).upsert(revision)
    deltas.release()
