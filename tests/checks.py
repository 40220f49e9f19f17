"""Helpers for comparing Spark results with reference SQL or Python values, and for inspecting query plans."""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from patentloom.definitions import get_sql_definition
from tests.inputs import SCHEMAS


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def sql_rows(folder: str, query: str) -> list[tuple]:
    return _connect_duckdb(str(folder)).sql(query).fetchall()


def get_reference_rows(folder: str, name: str) -> list[tuple]:
    """Run the named SQL definition against a source directory and return its rows."""
    return sql_rows(folder, get_sql_definition(name))


def _normalise_value(value):
    if isinstance(value, float):
        return round(value, 8)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of normalised rows for order-independent comparison."""
    return Counter(
        map(_normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_equals_sql(result: DataFrame, folder: str, query: str) -> None:
    reference = _connect_duckdb(str(folder)).sql(query)
    assert result.columns == reference.columns
    actual = to_multiset(result)
    expected = to_multiset(reference.fetchall())
    assert (
        actual == expected
    ), f"{folder}: surplus {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def assert_matches_reference(result: DataFrame, folder: str, name: str) -> None:
    assert_equals_sql(result, folder, get_sql_definition(name))


def final_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _iter_leaf_nodes(plan) -> Iterator:
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "AdaptiveSparkPlan":
            yield from _iter_leaf_nodes(leaf.executedPlan())
        elif leaf.nodeName().endswith("QueryStage"):
            yield from _iter_leaf_nodes(leaf.plan())
        else:
            yield leaf


def rows_scanned(result: DataFrame) -> Counter:
    """Run a query and count the rows its Parquet scans read after data skipping, keyed by directory name."""
    result.collect()
    counts = Counter()
    for scan in _iter_leaf_nodes(result._jdf.queryExecution().executedPlan()):
        if scan.nodeName().startswith("Scan parquet"):
            folder = scan.relation().location().rootPaths().head().getName()
            counts[folder] += scan.metrics().apply("numOutputRows").value()
    return counts


class ShuffleMetrics(NamedTuple):
    """Metrics for one executed shuffle; ``size`` is in uncompressed bytes."""

    columns: set[str]
    rows: int
    size: int


def _iter_shuffles(plan) -> Iterator[ShuffleMetrics]:
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "AdaptiveSparkPlan":
            yield from _iter_shuffles(leaf.executedPlan())
        elif leaf.nodeName().endswith("QueryStage"):
            if (stage := leaf.plan()).nodeName() == "Exchange":
                metrics = (
                    stage.metrics().apply(name).value()
                    for name in ("shuffleRecordsWritten", "dataSize")
                )
                yield ShuffleMetrics(set(stage.schema().fieldNames()), *metrics)
            yield from _iter_shuffles(stage)


def collect_shuffle_metrics(result: DataFrame) -> list[ShuffleMetrics]:
    """Run a query and return the metrics for each of its shuffles."""
    result.collect()
    return list(_iter_shuffles(result._jdf.queryExecution().executedPlan()))
