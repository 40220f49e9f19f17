"""Company analytics: rankings, portfolios, concentration, trends and entity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.names import reduced_name
from patentloom.operators.components import connected_components
from patentloom.operators.joins import fanout_join, skew_join, union_all
from patentloom.operators.ranking import rank_by_count, top_n_per_group
from patentloom.operators.similarity import find_similar_texts
from patentloom.placeholders import UNKNOWN_ASSIGNEE
from patentloom.plans import counts
from patentloom.plans.counts import TOP_N
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import materialize
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import DerivedWarehouse, Location, open_warehouse

# Shorter names produce too many false matches.
_MIN_COMPARED_NAME_LENGTH = 6


def _with_canonical_names(rows: DataFrame, warehouse: DerivedWarehouse) -> DataFrame:
    """Add each company's most frequent spelling as ``company_name``, along with its ``spelling_count``."""
    name_counts = (
        warehouse.printed_names.distinct().groupBy("company_id", "name").count()
    )
    canonical = name_counts.groupBy("company_id").agg(
        F.min(F.struct(-F.col("count"), "name"))["name"].alias("company_name"),
        F.count("*").alias("spelling_count"),
    )
    return rows.join(canonical, "company_id", "left").fillna(
        {"company_name": UNKNOWN_ASSIGNEE, "spelling_count": 0}
    )


def company_canonical_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all companies by patent count, with one row per company under its most frequent spelling."""
    warehouse = DerivedWarehouse(SourceFolder(spark, source_dir))
    by_company = counts.count_patents_by(
        filter_identified_links(warehouse.company_links, "company_id"), "company_id"
    )
    ranked = _with_canonical_names(rank_by_count(by_company, "patent_count"), warehouse)
    return ranked.select(
        "company_id", "company_name", "spelling_count", "patent_count", "rank"
    )


def top_companies_per_year(
    spark: SparkSession, source_dir: str, limit: int = TOP_N
) -> DataFrame:
    """Return each year's top companies by patent count. A co-owned patent counts fully for each owner."""
    warehouse = DerivedWarehouse(SourceFolder(spark, source_dir))
    holdings = warehouse.holdings(warehouse.dated_patents("year"))
    yearly = holdings.groupBy("year", "company_id").agg(
        F.count("*").alias("patent_count")
    )
    ranked = _with_canonical_names(
        top_n_per_group(yearly, "year", limit, "patent_count", "company_id"), warehouse
    )
    return ranked.select(
        "year", "position", "company_id", "company_name", "patent_count"
    )


def company_portfolios(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize each company's patents, co-owned patents, inventors, inventor countries and first and last year."""
    warehouse = open_warehouse(spark, location)
    holdings = warehouse.holdings(
        warehouse.patent_headers.select("patent_id", F.col("year").cast("int"))
    )
    co_owned = (
        holdings.groupBy("patent_id")
        .agg(F.count("*").alias("owners"))
        .filter(F.col("owners") > 1)
    )
    portfolios = (
        skew_join(holdings, co_owned, "patent_id", "left")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("patent_count"),
            F.count("owners").alias("co_owned"),
            F.min("year").cast("string").alias("first_year"),
            F.max("year").cast("string").alias("last_year"),
        )
    )

    inventors = filter_identified_links(warehouse.inventor_mentions, "inventor_id")
    joined = fanout_join(
        inventors, holdings, "patent_id", "inner", inventors, warehouse.company_mentions
    )
    pairs = joined.select("company_id", "inventor_id").distinct()
    by_country = skew_join(
        pairs, warehouse.inventor_countries, "inventor_id", "left"
    ).groupBy("company_id", "country")
    country_sort_key = F.when(
        F.col("country").isNotNull(), F.struct(-F.col("count"), "country")
    )
    inventor_stats = (
        by_country.count()
        .groupBy("company_id")
        .agg(
            F.sum("count").alias("inventor_count"),
            F.count("country").alias("country_count"),
            F.min(country_sort_key)["country"].alias("main_country"),
        )
    )
    return (
        portfolios.join(inventor_stats, "company_id", "left")
        .fillna(0, ["inventor_count", "country_count"])
        .select(
            "company_id",
            "patent_count",
            "co_owned",
            *inventor_stats.columns[1:],
            "first_year",
            "last_year"
        )
    )


def company_concentration(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each year's top-10 company share and the Herfindahl-Hirschman index over all companies."""
    warehouse = open_warehouse(spark, location)
    holdings = warehouse.holdings(warehouse.dated_patents("year"))
    sizes = holdings.groupBy("year", "company_id").agg(F.count("*").alias("size"))

    # Companies of equal size are interchangeable, so the window needs one row per size, not one per company.
    histogram = sizes.groupBy("year", "size").agg(F.count("*").alias("holders"))
    size, holders = F.col("size"), F.col("holders")
    larger_holders = (
        F.sum(holders).over(Window.partitionBy("year").orderBy(size.desc())) - holders
    )
    total = F.sum(size * holders)
    return (
        histogram.withColumn(
            "leaders", F.greatest(F.least(holders, 10 - larger_holders), F.lit(0))
        )
        .groupBy("year")
        .agg(
            F.sum(holders).alias("companies"),
            total.alias("holdings"),
            (F.sum(size * F.col("leaders")) / total).alias("top10_share"),
            (F.sum(F.pow(size, 2) * holders) / F.pow(total, 2)).alias("hhi"),
        )
    )


def company_trend_forecast(spark: SparkSession, location: Location) -> DataFrame:
    """Fit a least-squares line to each company's yearly patent counts and forecast the year after the data ends.

    Years without patents contribute nothing to the sums, so the fit needs only three aggregates per company.
    """
    warehouse = open_warehouse(spark, location)
    dated_patents = warehouse.dated_patents("year").withColumn(
        "year", F.col("year").cast("int")
    )
    aggregates = (
        warehouse.holdings(dated_patents)
        .groupBy("company_id")
        .agg(
            F.count("*").alias("patents"),
            F.sum("year").alias("year_sum"),
            F.min("year").alias("first"),
        )
        .withColumn("last", dated_patents.agg(F.max("year")).scalar())
    )
    patent_count = F.col("patents")
    first_year = F.col("first")
    last_year = F.col("last")
    year_count = last_year - first_year + 1
    mean_year = (first_year + last_year) / 2
    sum_of_squares = (F.pow(year_count, 3) - year_count) / 12
    slope = F.coalesce(
        F.try_divide(F.col("year_sum") - mean_year * patent_count, sum_of_squares),
        F.lit(0.0),
    )
    return aggregates.select(
        "company_id",
        year_count.alias("years"),
        slope.alias("slope"),
        (last_year + 1).alias("forecast_year"),
        F.greatest(
            patent_count / year_count + slope * (last_year + 1 - mean_year), F.lit(0.0)
        ).alias("forecast"),
    )


def company_id_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster company ids into families by shared printed names or historical ids, and count patents per family."""
    warehouse = DerivedWarehouse(SourceFolder(spark, source_dir))
    assignees, releases = warehouse.sources.read_releases()
    names = warehouse.printed_names.filter(
        (F.trim("name") != "") & (F.col("name") != UNKNOWN_ASSIGNEE)
    )
    # The latest release maps each id only to itself, so unmatched companies still get a row.
    match_keys = union_all(
        [
            names.unpivot("company_id", "name", "kind", "value"),
            assignees.unpivot("company_id", releases, "kind", "value"),
        ]
    )
    edges = (
        match_keys.dropna()
        .select(F.concat_ws(":", "kind", "value").alias("tie"), "company_id")
        .distinct()
    )
    families = connected_components(edges, "tie", "company_id").toDF(
        "company_id", "family_id", "family_size"
    )
    links = skew_join(warehouse.company_links, families, "company_id")
    by_family = counts.count_patents_by(links, "family_id").withColumnRenamed(
        "patent_count", "family_patents"
    )
    return (
        skew_join(families, by_family, "family_id", "left")
        .select(*families.columns, "family_patents")
        .fillna(0)
    )


def similar_company_names(spark: SparkSession, location: Location) -> DataFrame:
    """Find company id pairs with names within edit distance 2, ignoring case, whitespace and punctuation."""
    companies = (
        open_warehouse(spark, location)
        .companies.dropna()
        .filter(F.col("name") != UNKNOWN_ASSIGNEE)
    )
    normalized = companies.select(
        "company_id", reduced_name(F.col("name")).alias("text")
    )
    company_names = materialize(
        normalized.filter(F.length("text") >= _MIN_COMPARED_NAME_LENGTH).distinct()
    )

    name_counts = company_names.groupBy("text").count()
    exact = name_counts.filter(F.col("count") > 1).selectExpr(
        "text AS text_a", "text AS text_b", "0 AS distance"
    )
    matches = find_similar_texts(name_counts.select("text")).unionByName(exact)
    pairs = materialize(
        skew_join(matches, company_names.toDF("one", "text_a"), "text_a")
    )
    pairs = fanout_join(
        pairs, company_names.toDF("other", "text_b"), "text_b", "inner", like=pairs
    )
    left_id, right_id = F.col("one"), F.col("other")
    return (
        pairs.filter(left_id != right_id)
        .groupBy(
            F.least(left_id, right_id).alias("company_a"),
            F.greatest(left_id, right_id).alias("company_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )
