"""End-to-end pipeline from raw tables to exports and reports, published at stable paths for downstream consumers."""

import json
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import union_all
from patentloom.plans.report import DOCUMENT, report_bundle
from patentloom.session import run_concurrently
from patentloom.sources.folder import SourceFolder
from patentloom.storage import files
from patentloom.storage.delimited import (
    read_merged_text,
    read_delimited,
    write_delimited,
)
from patentloom.storage.scratch import create_scratch_folder
from patentloom.storage.store import Store
from patentloom.warehouse.build import build_warehouse
from patentloom.warehouse.model import Warehouse

# Fixed paths relative to the output folder, mapped to their source warehouse table or report sheet.
EXPORT_PATHS = {
    "clean_data/clean_patents.csv": "patents",
    "clean_data/clean_inventors.csv": "inventors",
    "clean_data/clean_companies.csv": "companies",
}
SHEET_PATHS = {
    "output/top_inventors.csv": "top_inventors",
    "output/top_companies.csv": "top_companies",
    "output/country_trends.csv": "yearly_trend",
}
DOCUMENT_PATH = "output/patent_report.json"
DELIVERABLES = [*EXPORT_PATHS, *SHEET_PATHS, DOCUMENT_PATH]


def _stage_deliverables(warehouse: Warehouse, reports: Store, staging_dir: str) -> None:
    """Stage the exports as part files written by the executors. Reports are small, so each is a single file."""
    spark = warehouse.spark
    exports = {
        files.join(staging_dir, path): getattr(warehouse, table)
        for path, table in EXPORT_PATHS.items()
    }
    run_concurrently(
        spark, *(partial(write_delimited, df, path) for path, df in exports.items())
    )
    for path, sheet in SHEET_PATHS.items():
        files.write_text(
            spark,
            files.join(staging_dir, path),
            read_merged_text(spark, reports.path(sheet)),
        )
    files.write_text(
        spark,
        files.join(staging_dir, DOCUMENT_PATH),
        files.read_text(spark, reports.path(DOCUMENT)),
    )


def _commit_deliverables(
    spark: SparkSession, staged: str, root: str, earlier: str
) -> None:
    """Replace the published deliverables with the staged ones, rolling back on failure or interruption."""
    with ExitStack() as rollback:
        for path in DELIVERABLES:
            new, target, backup = (
                files.join(folder, path) for folder in (staged, root, earlier)
            )
            moves = (
                [(target, backup), (new, target)]
                if files.exists(spark, target)
                else [(new, target)]
            )
            for source, destination in moves:
                files.move(spark, source, destination)
                rollback.callback(files.move, spark, destination, source)
        rollback.pop_all()


def _describe_deliverable(spark: SparkSession, root: str, path: str) -> DataFrame:
    full_path = files.join(root, path)
    if path == DOCUMENT_PATH:
        df = spark.read.schema("total_patents long").json(
            full_path, multiLine=True, mode="FAILFAST"
        )
        field_names = list(json.loads(files.read_text(spark, full_path)))
        patent_sum = F.sum("total_patents")
    else:
        df = read_delimited(spark, full_path)
        sheet_total = F.coalesce(F.sum(F.col("patent_count").cast("long")), F.lit(0))
        field_names = df.columns
        patent_sum = sheet_total if path in SHEET_PATHS else F.lit(None).cast("long")
    return df.agg(
        F.lit(path).alias("path"),
        F.lit(field_names).alias("field_names"),
        F.count("*").alias("record_count"),
        patent_sum.alias("patent_sum"),
    )


def publish_deliverables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, run the report and publish three exports and four reports at fixed paths.

    All seven are staged before any is published, and none is visible partially written. The previous run's output is
    backed up in the ``earlier`` folder and restored if this run fails partway. Returns each deliverable's field names,
    record count and patent total, read back from its published path.
    """
    root = output_dir or create_scratch_folder(spark, "published").path
    store = Store(spark, files.join(root, "warehouse"))
    reports_dir = files.join(root, "reports")
    warehouse = build_warehouse(SourceFolder(spark, source_dir), store, export=False)
    report_bundle(spark, warehouse, reports_dir)

    staging = files.ManagedFolder(spark, root, "_staging")
    try:
        _stage_deliverables(warehouse, Store(spark, reports_dir), staging.path)
        _commit_deliverables(
            spark,
            staging.path,
            root,
            files.join(root, "earlier", f"before-{store.identity}"),
        )
    finally:
        staging.remove()
    for path in DELIVERABLES:
        print(f"Published {files.join(root, path)}")
    return union_all(_describe_deliverable(spark, root, path) for path in DELIVERABLES)
