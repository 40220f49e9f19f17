"""SQL sessions on a stored warehouse, and an audit of its rows against the declared primary and foreign keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import union_all
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Store
from patentloom.warehouse.build import build_warehouse
from patentloom.warehouse.keys import read_key_violations, count_unmatched_keys
from patentloom.warehouse.model import Location, StoredWarehouse, open_stored
from patentloom.warehouse.schema import Relation, load_relations
from patentloom.warehouse.spark_catalog import publish


class SqlSession:
    """An isolated Spark session that copies the configuration of ``spark`` and exposes a warehouse's tables by name.

    Opening it reads only the warehouse's manifest. Each statement reads all tables at the latest committed version, so
    changes committed by merges, streams and updates in the meantime are visible to the next statement.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark.newSession()
        for name, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(name):
                self.spark.conf.set(name, value)
        self._location = open_stored(spark, location).store.root

    def newest(self) -> StoredWarehouse:
        """Return the warehouse pinned to its latest version, for consistent reads across several statements."""
        return open_stored(self.spark, self._location)

    def sql(self, statement: str, parameters: dict | list | None = None) -> DataFrame:
        """Run any Spark SQL, with ``:name`` or ``?`` markers bound to ``parameters``."""
        return self.newest().sql(statement, parameters)


def _count_key_violations(
    relation: Relation, column: str, rows: DataFrame, ids: dict[str, DataFrame]
) -> Column:
    if column == relation.primary_key:
        counts = (
            rows.dropna(subset=column)
            .groupBy(column)
            .count()
            .filter(F.col("count") > 1)
        )
    elif column in relation.foreign_keys:
        counts = count_unmatched_keys(rows, column, ids[relation.foreign_keys[column]])
    else:
        return F.lit(None).cast("long")
    return counts.agg(F.zeroifnull(F.sum(counts.columns[-1]))).scalar()


def _audit_relation(
    relation: Relation, rows: DataFrame, ids: dict[str, DataFrame]
) -> DataFrame:
    counts = rows.agg(
        F.count("*").alias("_rows"),
        *(F.count(column).alias(column) for column in rows.columns),
    )
    entries = (
        F.struct(
            F.lit(relation.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(bool(relation.view)).alias("is_view"),
            F.lit(column == relation.primary_key).alias("primary_key"),
            F.lit(relation.foreign_keys.get(column)).cast("string").alias("refers_to"),
            F.col(column).alias("filled_rows"),
            (F.col("_rows") - F.col(column)).alias("null_rows"),
            _count_key_violations(relation, column, rows, ids).alias("violating_rows"),
        )
        for column in rows.columns
    )
    return counts.select(F.array(*entries).alias("entries")).select(F.inline("entries"))


def warehouse_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report the declared key and the non-null, null and violating row counts for every column of a stored warehouse.

    All rows with a duplicate value violate a primary key. Rows whose value, including 'UNKNOWN', is not a primary key
    of the referenced table violate a foreign key. The audit is read-only and does not need the sources.
    """
    warehouse = open_stored(spark, location)
    relations = load_relations(warehouse.store)
    tables = {name: warehouse.sql(f"TABLE {name}") for name in relations}
    primary_keys = {
        name: tables[name].select(rel.primary_key)
        for name, rel in relations.items()
        if rel.primary_key
    }
    return union_all(
        _audit_relation(relation, tables[name], primary_keys)
        for name, relation in relations.items()
    )


def key_findings(spark: SparkSession, location: Location) -> DataFrame:
    """Return the foreign key violations recorded when a stream or backfill added links, by warehouse version."""
    return read_key_violations(open_stored(spark, location).store)


def warehouse_sql_access(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse, then open and audit it in a separate session using only its location.

    If ``database`` is given, the tables are also published under that name in the Spark catalog.
    """
    store = build_warehouse(
        SourceFolder(spark, source_dir), Store(spark, warehouse_dir), export=False
    ).store
    if database:
        publish(store, database)
    sql_session = SqlSession(spark, store.root)
    return Snapshot(
        warehouse_audit(sql_session.spark, sql_session.newest()), reader=spark
    ).rows
