"""Exports of cleaned data: CSV files with completeness metrics, and extracts by year range."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import DEFAULT_YEARS, year_between
from patentloom.operators.joins import union_all
from patentloom.session import run_concurrently
from patentloom.storage.delimited import read_delimited, write_delimited
from patentloom.storage.store import Store
from patentloom.warehouse.merges import replace_patents
from patentloom.warehouse.model import Location, StoredWarehouse, open_warehouse


def _profile_columns(export_name: str, rows: DataFrame) -> DataFrame:
    column_metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.coalesce(F.sum(F.length(name)), F.lit(0)).alias("char_count"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.array(*column_metrics).alias("figures")).select(
        F.lit(export_name).alias("export_name"), F.inline("figures")
    )


def clean_csv_export(
    spark: SparkSession, location: Location, output_dir: str | None = None
) -> DataFrame:
    """Export patents, inventors and companies as CSV, then read the files back and profile every column."""
    warehouse = open_warehouse(spark, location)
    exports = {
        "clean_patents": warehouse.patents,
        "clean_inventors": warehouse.inventors,
        "clean_companies": warehouse.companies,
    }
    store = Store(spark, output_dir)
    with store.revise() as revision:
        write_tasks = [
            partial(write_delimited, df, revision.new_path(name))
            for name, df in exports.items()
        ]
        run_concurrently(spark, *write_tasks)
    return union_all(
        _profile_columns(name, read_delimited(spark, store.path(name), df.schema))
        for name, df in exports.items()
    )


def year_range_extract(
    spark: SparkSession,
    location: Location,
    years: tuple[int, int] = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the stored patents in an inclusive year range, pruning the partitions of other years.

    If ``location`` is a source folder, its patents are first written to ``warehouse_dir``, overwriting existing ones.
    """
    warehouse = open_warehouse(spark, location)
    if not isinstance(warehouse, StoredWarehouse):
        store = Store(spark, warehouse_dir)
        replace_patents(store, warehouse.patents)
        warehouse = StoredWarehouse(store)
    return warehouse.patents.filter(year_between(F.col("year"), *years))
