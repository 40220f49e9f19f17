"""Inventor analytics over time: careers, moves between companies and team sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import longest_run
from patentloom.operators.joins import skew_join
from patentloom.operators.sequences import with_previous, with_range_bucket
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Location, open_warehouse


def _patents_with_single_id(links: DataFrame, id_column: str) -> DataFrame:
    """Return ``patent_id`` and ``id_column`` for patents linked to exactly one distinct non-null id."""
    id_bounds = links.groupBy("patent_id").agg(
        F.min(id_column).alias(id_column), F.max(id_column).alias("greatest")
    )
    return id_bounds.filter(F.col(id_column) == F.col("greatest")).drop("greatest")


def inventor_careers(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize each inventor's patents, solo patents, first and last date, active years and longest yearly streak."""
    warehouse = open_warehouse(spark, location)
    filing_dates = warehouse.patent_headers.select(
        "patent_id", F.col("filing_date").cast("date").alias("day")
    )
    solo = _patents_with_single_id(warehouse.inventor_mentions, "inventor_id").select(
        "patent_id", F.lit(True).alias("solo")
    )
    active_years = F.collect_set(F.year("day"))
    return (
        warehouse.inventorships(filing_dates.join(solo, "patent_id", "left"))
        .groupBy("inventor_id")
        .agg(
            F.count("*").alias("patent_count"),
            F.count("solo").alias("solo_patents"),
            F.min("day").cast("string").alias("first_date"),
            F.max("day").cast("string").alias("last_date"),
            F.size(active_years).alias("active_years"),
            longest_run(active_years).alias("longest_run"),
        )
    )


def inventor_moves(spark: SparkSession, location: Location) -> DataFrame:
    """Detect company changes between an inventor's consecutive patents, using only dated, single-owner patents."""
    warehouse = open_warehouse(spark, location)
    sort_keys = ["filing_date", "patent_id"]
    sole_owners = _patents_with_single_id(
        filter_identified_links(warehouse.company_mentions, "company_id"), "company_id"
    )
    patents = with_range_bucket(
        warehouse.dated_patents("filing_date").join(sole_owners, "patent_id"), sort_keys
    )
    lagged = with_previous(
        warehouse.inventorships(patents),
        "inventor_id",
        sort_keys,
        ["company_id", "filing_date"],
    )
    return lagged.filter(F.col("company_id") != F.col("previous.company_id")).select(
        "inventor_id",
        "patent_id",
        "filing_date",
        F.col("previous.company_id").alias("from_company"),
        F.col("company_id").alias("to_company"),
        F.datediff("filing_date", "previous.filing_date").alias("gap_days"),
    )


def team_size_by_year(spark: SparkSession, location: Location) -> DataFrame:
    """Compute inventor team size statistics and the number of multi-country teams per year."""
    warehouse = open_warehouse(spark, location)
    mentions = filter_identified_links(
        warehouse.inventor_mentions, "inventor_id"
    ).distinct()
    teams = (
        skew_join(mentions, warehouse.inventor_countries, "inventor_id", "left")
        .groupBy("patent_id")
        .agg(
            F.count("*").alias("size"),
            (F.min("country") != F.max("country")).alias("international"),
        )
    )
    # Spark's exact median keeps and merges one counter per distinct size, so it never buffers a group's rows.
    return (
        teams.join(warehouse.dated_patents("year"), "patent_id")
        .groupBy("year")
        .agg(
            F.count("*").alias("patents"),
            F.avg("size").alias("mean_size"),
            F.median("size").alias("median_size"),
            F.max("size").alias("max_size"),
            F.count_if("international").alias("international_patents"),
        )
    )
