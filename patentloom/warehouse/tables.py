"""Access to the individual cleaned tables, for inspection or for downstream systems.

``location`` is a source folder or a stored warehouse; ``source_dir`` is always a source folder.
"""

from pyspark.sql import DataFrame, SparkSession

from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.warehouse.model import (
    RELATIONSHIPS,
    DerivedLegacyWarehouse,
    DerivedWarehouse,
    Location,
    open_warehouse,
)


def clean_patents(spark: SparkSession, location: Location) -> DataFrame:
    """Return every patent with its normalised date, year and abstract."""
    return open_warehouse(spark, location).patents


def clean_inventors(spark: SparkSession, location: Location) -> DataFrame:
    """Return one row per inventor id, with a single name and country."""
    return open_warehouse(spark, location).inventors


def clean_companies(spark: SparkSession, location: Location) -> DataFrame:
    """Return each company id in the latest release with all of its name variants."""
    return open_warehouse(spark, location).companies


def inventor_links(spark: SparkSession, location: Location) -> DataFrame:
    """Return the links from known patents to their inventors, including duplicates."""
    return open_warehouse(spark, location).patent_inventor


def assignee_links(spark: SparkSession, location: Location) -> DataFrame:
    """Return the links from known patents to their assignees, including duplicates."""
    return open_warehouse(spark, location).company_links


def relationships_view(spark: SparkSession, location: Location) -> DataFrame:
    """Register and return ``patent_relationships``: inventor links joined to company links on ``patent_id``."""
    relationships = open_warehouse(spark, location).relationships
    relationships.createOrReplaceTempView(RELATIONSHIPS)
    return relationships


def inventors_without_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the inventors without the locations source, so every country is 'Unknown'."""
    return DerivedWarehouse(
        SourceFolder(spark, source_dir, without=[layouts.LOCATIONS])
    ).inventors


def companies_without_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the companies without the assignee names source, giving one unnamed row per id."""
    return DerivedWarehouse(
        SourceFolder(spark, source_dir, without=[layouts.ASSIGNEE_NAMES])
    ).companies


def legacy_clean_patents(spark: SparkSession, location: Location) -> DataFrame:
    """Return every patent in the legacy schema, with a parsed date, an integer year and a default title."""
    return open_warehouse(spark, location, legacy=True).patents


def legacy_clean_inventors(spark: SparkSession, location: Location) -> DataFrame:
    """Return the legacy inventor file cleaned row by row, taking the country from the file itself."""
    return open_warehouse(spark, location, legacy=True).inventors


def legacy_clean_companies(spark: SparkSession, location: Location) -> DataFrame:
    """Return the legacy company file cleaned row by row, dropping rows that have no id."""
    return open_warehouse(spark, location, legacy=True).companies


def legacy_links_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the legacy relationship table from the two link files, keeping patents that appear in only one."""
    return DerivedLegacyWarehouse(SourceFolder(spark, source_dir)).links_from_files()


def legacy_links_from_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the legacy relationship table from the applications' pipe-separated id lists."""
    return DerivedLegacyWarehouse(SourceFolder(spark, source_dir)).links_from_lists()
