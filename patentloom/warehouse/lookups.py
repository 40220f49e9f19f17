"""Look up full patent records by id in a stored warehouse."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.probes import KeyFilter
from patentloom.session import run_concurrently
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot, materialize
from patentloom.storage.store import Store
from patentloom.warehouse.build import build_warehouse
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Location, Warehouse, open_stored


def _links(links: DataFrame, id_column: str, patents: DataFrame) -> DataFrame:
    matched_links = skew_join(
        filter_identified_links(links, id_column),
        patents.select("patent_id"),
        "patent_id",
        "left_semi",
    )
    return materialize(matched_links.distinct())


def _collect_per_patent(df: DataFrame, name: str, *fields: str) -> DataFrame:
    return df.groupBy("patent_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
    )


def _collect_inventors(warehouse: Warehouse, patents: DataFrame) -> DataFrame:
    links = _links(warehouse.inventor_links, "inventor_id", patents)
    inventors = warehouse.rows_among(
        "distinct_inventors", KeyFilter(links, "inventor_id")
    )
    return _collect_per_patent(
        skew_join(links, inventors, "inventor_id", "left"),
        "inventors",
        "inventor_id",
        "name",
        "country",
    )


def _collect_companies(warehouse: Warehouse, patents: DataFrame) -> DataFrame:
    links = _links(warehouse.company_links, "company_id", patents)
    companies = warehouse.rows_among("companies", KeyFilter(links, "company_id"))
    names = companies.groupBy("company_id").agg(
        F.sort_array(F.collect_set("name")).alias("names")
    )
    links_with_names = skew_join(links, names, "company_id", "left").withColumn(
        "names", F.coalesce("names", F.array())
    )
    return _collect_per_patent(links_with_names, "companies", "company_id", "names")


def get_patent_records(
    spark: SparkSession, location: Location, ids: str | Iterable[str] | DataFrame
) -> DataFrame:
    """Return the stored record of each requested patent, with its identified inventors and assignees.

    ``ids`` is a comma-separated string, an iterable, or a DataFrame of any size with a ``patent_id`` column. Matching
    is exact, duplicates and nulls are ignored, and an id that is not ``found`` has nulls in the remaining columns.
    Small lookups read only the pages that may contain the ids, and only the link partitions for those patents' years.
    """
    warehouse = open_stored(spark, location)
    if not isinstance(ids, DataFrame):
        id_list = ids.split(",") if isinstance(ids, str) else list(ids)
        ids = spark.createDataFrame(
            pa.table({"patent_id": pa.array(id_list, pa.string())})
        )
    requested_ids = materialize(
        ids.select(F.col("patent_id").cast("string")).dropna().distinct()
    )
    warehouse = warehouse.of_ids(KeyFilter(requested_ids, "patent_id"))
    matched_patents = warehouse.patents.join(requested_ids, "patent_id", "left_semi")
    found = Snapshot(
        matched_patents.withColumn("found", F.lit(True)), years=F.collect_set("year")
    )
    pruned_warehouse = warehouse.of_years(
        F.col("year").isin(found.figures["years"]) | F.isnull("year")
    )
    inventors, companies = run_concurrently(
        spark,
        lambda: _collect_inventors(pruned_warehouse, found.rows),
        lambda: _collect_companies(pruned_warehouse, found.rows),
    )
    records = requested_ids.join(found.rows, "patent_id", "left")
    array_columns = (
        F.when(F.col("found"), F.coalesce(name, F.array())).alias(name)
        for name in ("inventors", "companies")
    )
    return (
        records.join(inventors, "patent_id", "left")
        .join(companies, "patent_id", "left")
        .select(
            "patent_id",
            F.isnotnull("found").alias("found"),
            "title",
            "filing_date",
            "abstract",
            *array_columns
        )
    )


def patent_lookup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the stored records of all patents in the update feed, for review before the updates are applied.

    If ``warehouse_dir`` has no warehouse yet, one is first built from ``source_dir``.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, warehouse_dir)
    if "patents" not in store:
        build_warehouse(sources, store, export=False)
    return get_patent_records(spark, store.root, sources.read(layouts.PATENT_UPDATES))
