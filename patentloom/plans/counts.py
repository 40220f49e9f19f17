"""Patent count aggregations shared by several queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.sets import union_sizes
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Warehouse

TOP_N = 10


def count_patents_by(links: DataFrame, *keys: str) -> DataFrame:
    """Count distinct patents per key as ``patent_count``.

    Spark deduplicates on key and patent together and then sums partial counts, so a hot key stays spread across
    partitions.
    """
    return links.groupBy(*keys).agg(F.count_distinct("patent_id").alias("patent_count"))


def total_patents(warehouse: Warehouse) -> Column:
    """Return the total patent count, including undated patents, as a scalar subquery."""
    return warehouse.patent_headers.agg(F.count("*")).scalar()


def patents_per_inventor_name(links: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate inventor links to ``inventor_name, patent_count``.

    Inventors with the same name are grouped together, and a patent they share counts once.
    """
    names = warehouse.inventor_names.withColumnRenamed("name", "inventor_name")
    return count_patents_by(skew_join(links, names, "inventor_id"), "inventor_name")


def patents_per_country(links: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate inventor links to ``country, patent_count``. A patent counts once for each of its known countries."""
    return count_patents_by(
        skew_join(links, warehouse.inventor_countries, "inventor_id"), "country"
    )


def patents_per_company_name(links: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate company links to ``company_name, patent_count``, combining all ids that share a spelling.

    Each id's patents are encoded as bitmaps once, and the bitmaps are merged per spelling.
    """
    spellings = warehouse.companies.selectExpr(
        "name AS key", "company_id AS set"
    ).dropna()
    patents = filter_identified_links(links, "company_id").selectExpr(
        "company_id AS set", "patent_id AS member"
    )
    return union_sizes(spellings, patents).toDF("company_name", "patent_count")
