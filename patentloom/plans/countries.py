"""Patent analytics by inventor country. Windows run over aggregates, with at most one row per country or year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.shares import percent
from patentloom.operators.joins import scan_join, skew_join
from patentloom.operators.ranking import top_n_per_group
from patentloom.placeholders import UNKNOWN
from patentloom.plans import counts
from patentloom.plans.counts import TOP_N
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Location, open_warehouse


def country_year_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Count patents per country and year, with the yearly share, rank and year-over-year change."""
    warehouse = open_warehouse(spark, location)
    dated_patents = warehouse.dated_patents("year")
    mentions = filter_identified_links(warehouse.inventor_mentions, "inventor_id")
    links = scan_join(
        skew_join(mentions, warehouse.inventor_countries, "inventor_id"),
        dated_patents,
        "patent_id",
    )
    year_totals = dated_patents.groupBy("year").agg(F.count("*").alias("year_total"))
    count = F.col("patent_count")
    prior_year_window = (
        Window.partitionBy("country")
        .orderBy(F.col("year").cast("int"))
        .rangeBetween(-1, -1)
    )
    return (
        counts.count_patents_by(links, "country", "year")
        .join(year_totals, "year")
        .select(
            "country",
            "year",
            count,
            percent(count, F.col("year_total")).alias("share_percent"),
            (count - F.coalesce(F.sum(count).over(prior_year_window), F.lit(0))).alias(
                "yearly_change"
            ),
            F.rank()
            .over(Window.partitionBy("year").orderBy(count.desc()))
            .cast("long")
            .alias("year_rank"),
        )
    )


def top_inventors_per_country(
    spark: SparkSession, location: Location, limit: int = TOP_N
) -> DataFrame:
    """Return the top inventors by patent count in each known country."""
    warehouse = open_warehouse(spark, location)
    by_inventor = counts.count_patents_by(
        filter_identified_links(warehouse.inventor_links, "inventor_id"), "inventor_id"
    )
    with_country = by_inventor.join(
        warehouse.inventors.filter(F.col("country") != UNKNOWN), "inventor_id"
    )
    return top_n_per_group(
        with_country, "country", limit, "patent_count", "inventor_id"
    ).select(
        "country",
        "position",
        "inventor_id",
        F.col("name").alias("inventor_name"),
        "patent_count",
    )


def fractional_country_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Compute fractional patent counts per country, with shares that sum to 100.

    Each patent is split evenly among its inventors, or attributed to 'Unknown' if it has none.
    """
    warehouse = open_warehouse(spark, location)
    mentions = filter_identified_links(
        warehouse.inventor_mentions, "inventor_id"
    ).distinct()
    by_country = (
        skew_join(mentions, warehouse.inventors, "inventor_id")
        .groupBy("patent_id", "country")
        .count()
    )
    credits = by_country.withColumn(
        "credit", F.col("count") / F.sum("count").over(Window.partitionBy("patent_id"))
    )
    return (
        warehouse.patent_headers.select("patent_id")
        .join(credits, "patent_id", "left")
        .fillna({"country": UNKNOWN, "credit": 1.0})
        .groupBy("country")
        .agg(
            F.count("*").alias("whole_count"), F.sum("credit").alias("fractional_count")
        )
        .withColumn(
            "share_percent",
            percent(F.col("fractional_count"), counts.total_patents(warehouse)),
        )
    )


def country_collaboration(spark: SparkSession, location: Location) -> DataFrame:
    """Count co-invented patents per country pair, with the Jaccard similarity of the two countries' patent sets."""
    warehouse = open_warehouse(spark, location)
    links = skew_join(
        filter_identified_links(warehouse.inventor_links, "inventor_id"),
        warehouse.inventor_countries,
        "inventor_id",
    )
    per_patent = links.groupBy("patent_id").agg(
        F.sort_array(F.collect_set("country")).alias("countries")
    )

    # Most patents share their set of country codes with many others, so generate pairs once per distinct set.
    country_sets = per_patent.groupBy("countries").agg(F.count("*").alias("patents"))
    exploded = country_sets.select(
        "*", F.posexplode("countries").alias("index", "country_a")
    )
    totals = exploded.groupBy("country_a").agg(F.sum("patents").alias("patents_a"))
    pair_counts = (
        exploded.withColumn(
            "country_b",
            F.explode(F.slice("countries", F.col("index") + 2, F.size("countries"))),
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum("patents").alias("joint_patents"))
    )
    union_size = F.col("patents_a") + F.col("patents_b") - F.col("joint_patents")
    return (
        pair_counts.join(totals, "country_a")
        .join(totals.toDF("country_b", "patents_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "joint_patents",
            (F.col("joint_patents") / union_size).alias("overlap"),
        )
    )
