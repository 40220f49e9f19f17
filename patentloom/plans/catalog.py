"""The seven standard queries and the job that runs them and saves their results. Both layouts are supported."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import UnknownQueryError
from patentloom.functions.shares import percent
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.ranking import rank_by_count, top_n
from patentloom.placeholders import UNKNOWN_ID
from patentloom.plans import counts
from patentloom.plans.counts import TOP_N
from patentloom.plans.dashboard import YearRange, year_bounds
from patentloom.plans.previews import SAMPLE_SIZE, inner_preview
from patentloom.session import run_concurrently
from patentloom.storage.scratch import materialize
from patentloom.storage.store import Store
from patentloom.warehouse.build import get_or_build_warehouse
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Location, Warehouse, open_warehouse

PROLIFIC_THRESHOLD = 100

_OWNER_TREND_SQL = """
    SELECT year, count(*) AS patent_count, count(owned) AS owned_count
    FROM patents
    JOIN (SELECT DISTINCT patent_id FROM patent_inventor) USING (patent_id)
    LEFT JOIN (SELECT DISTINCT patent_id, true AS owned FROM patent_assignee WHERE company_id != :no_id)
        USING (patent_id)
    WHERE CAST(year AS INT) BETWEEN :first AND :last
    GROUP BY year
"""


def _patents_per_name(warehouse: Warehouse) -> DataFrame:
    return counts.patents_per_inventor_name(
        filter_identified_links(warehouse.inventor_links, "inventor_id"), warehouse
    )


def _top_names(by_name: DataFrame, limit: int = TOP_N) -> DataFrame:
    return top_n(by_name, limit, "patent_count", "inventor_name")


def _ranked_names(by_name: DataFrame) -> DataFrame:
    return rank_by_count(by_name, "patent_count").orderBy("rank", "inventor_name")


def top_inventors_by_name(
    spark: SparkSession, location: Location, limit: int = TOP_N
) -> DataFrame:
    """Return the top inventor names by patent count."""
    return _top_names(_patents_per_name(open_warehouse(spark, location)), limit)


def top_companies_by_name(
    spark: SparkSession, location: Location, limit: int = TOP_N
) -> DataFrame:
    """Return the top company names by patent count, counting each spelling separately.

    As in the relationships view, patents without inventors are excluded.
    """
    warehouse = open_warehouse(spark, location)
    patents_with_inventors = warehouse.known(
        warehouse.inventor_mentions.select("patent_id").distinct()
    )
    links = skew_join(
        warehouse.company_mentions, patents_with_inventors, "patent_id", "left_semi"
    )
    return top_n(
        counts.patents_per_company_name(links, warehouse),
        limit,
        "patent_count",
        "company_name",
    )


def country_share(
    spark: SparkSession, location: Location, limit: int = TOP_N
) -> DataFrame:
    """Return the top countries by patent count with their share of all patents. Joint patents count once per country."""
    warehouse = open_warehouse(spark, location)
    by_country = counts.patents_per_country(
        filter_identified_links(warehouse.inventor_links, "inventor_id"), warehouse
    )
    total_patents = warehouse.patent_headers.agg(F.count("patent_id")).scalar()
    share = F.round(percent(F.col("patent_count"), total_patents), 2)
    return top_n(by_country, limit, "patent_count", "country").withColumn(
        "share_percent", share
    )


def yearly_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Return the patent count per year, omitting years without patents."""
    dated_patents = open_warehouse(spark, location).dated_patents("year")
    return (
        dated_patents.groupBy("year")
        .agg(F.count("*").alias("patent_count"))
        .orderBy("year")
    )


def join_sample(
    spark: SparkSession, location: Location, limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a preview of patents joined with their inventors and companies: the first rows by patent id."""
    return inner_preview(open_warehouse(spark, location), limit)


def prolific_by_country(
    spark: SparkSession, location: Location, threshold: int = PROLIFIC_THRESHOLD
) -> DataFrame:
    """Count inventors with more than ``threshold`` patents and sum their counts, per country (including 'Unknown')."""
    warehouse = open_warehouse(spark, location)
    # Mention count is an upper bound on patent count, so prefilter on it to skip the distinct count for other inventors.
    mention_counts = (
        filter_identified_links(warehouse.inventor_mentions, "inventor_id")
        .groupBy("inventor_id")
        .count()
    )
    candidates = materialize(
        mention_counts.filter(F.col("count") > threshold).select("inventor_id")
    )
    links = warehouse.known(
        skew_join(warehouse.inventor_mentions, candidates, "inventor_id", "left_semi")
    )
    by_inventor = counts.count_patents_by(links, "inventor_id")
    countries = warehouse.inventors.select("inventor_id", "country").join(
        candidates, "inventor_id", "left_semi"
    )
    return (
        by_inventor.filter(F.col("patent_count") > threshold)
        .join(countries.distinct() if warehouse.is_legacy else countries, "inventor_id")
        .groupBy("country")
        .agg(
            F.count_distinct("inventor_id").alias("num_prolific_inventors"),
            F.sum("patent_count").alias("total_patents_by_them"),
        )
        .orderBy(F.desc("num_prolific_inventors"), "country")
    )


def inventor_ranking(spark: SparkSession, location: Location) -> DataFrame:
    """Rank all inventor names by patent count. Ties share a rank and leave a gap."""
    return _ranked_names(_patents_per_name(open_warehouse(spark, location)))


# Maps each query name to its function and its patent count column, if it has one.
CATALOG: dict[str, tuple[Callable[[SparkSession, Location], DataFrame], str | None]] = {
    "top_inventors_by_name": (top_inventors_by_name, "patent_count"),
    "top_companies_by_name": (top_companies_by_name, "patent_count"),
    "country_share": (country_share, "patent_count"),
    "yearly_trend": (yearly_trend, "patent_count"),
    "join_sample": (join_sample, None),
    "prolific_by_country": (prolific_by_country, "total_patents_by_them"),
    "inventor_ranking": (inventor_ranking, "patent_count"),
}
# Final transformations of the queries that share the patent counts per inventor name, which a full run computes once.
_NAME_COUNT_QUERIES = {
    "top_inventors_by_name": _top_names,
    "inventor_ranking": _ranked_names,
}


def query_catalog_run(
    spark: SparkSession,
    location: Location,
    output_dir: str | None = None,
    only: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Run all catalog queries, or ``only`` one, on the stored warehouse and save each result under its query name.

    Returns, per query, the number of stored rows and the sum of their patent counts.
    """
    if only is not None and only not in CATALOG:
        raise UnknownQueryError(
            f"The catalog has no query named {only!r}; choose from {', '.join(CATALOG)}."
        )
    selected_queries = {
        name: entry for name, entry in CATALOG.items() if only in (None, name)
    }
    warehouse = get_or_build_warehouse(spark, location, legacy, slim=False)
    result_store = Store(spark, output_dir)
    by_name = materialize(_patents_per_name(warehouse)) if only is None else None
    with result_store.revise() as revision:

        def run_and_save(name: str) -> None:
            query, _ = selected_queries[name]
            can_reuse_counts = by_name is not None and name in _NAME_COUNT_QUERIES
            revision.replace(
                name,
                (
                    _NAME_COUNT_QUERIES[name](by_name)
                    if can_reuse_counts
                    else query(spark, warehouse)
                ),
            )

        run_concurrently(
            spark, *(partial(run_and_save, name) for name in selected_queries)
        )
    return union_all(
        result_store.read(name).agg(
            F.lit(name).alias("query_name"),
            F.count("*").alias("row_count"),
            F.sum(count_col or F.lit(None).cast("long")).alias("count_sum"),
        )
        for name, (_, count_col) in selected_queries.items()
    )


def legacy_query_catalog_run(
    spark: SparkSession,
    location: Location,
    output_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Run the catalog queries on a warehouse with the legacy layout."""
    return query_catalog_run(spark, location, output_dir, only, legacy=True)


def owner_trend(
    spark: SparkSession, location: Location, years: YearRange | None = None
) -> DataFrame:
    """Count patents with inventors per year, and how many have an identified owner, optionally within ``years``.

    Runs as parameterized SQL on the registered views, like an analyst's ad hoc queries.
    """
    warehouse = open_warehouse(spark, location)
    first_year, last_year = years or year_bounds(warehouse.patent_headers).first()
    return warehouse.sql(
        _OWNER_TREND_SQL, {"first": first_year, "last": last_year, "no_id": UNKNOWN_ID}
    )


def run_sql(spark: SparkSession, location: Location, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the warehouse tables and the ``patent_relationships`` view."""
    return open_warehouse(spark, location).sql(statement)
