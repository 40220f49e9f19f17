"""Fast approximate metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators import ranges
from patentloom.operators.joins import fanout_join
from patentloom.plans import counts
from patentloom.plans.dashboard import Dashboard, year_bounds
from patentloom.storage.store import Store
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Location, Warehouse, open_warehouse

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def year_summaries(warehouse: Warehouse) -> DataFrame:
    """Compute each year's patent count and HyperLogLog sketches of its inventor names and company names."""
    dashboard = Dashboard(warehouse)
    inventor_sketches = (
        dashboard.inventor_names("year")
        .groupBy("year")
        .agg(_hll_sketch("name").alias("inventors"))
    )
    company_sketches = (
        dashboard.company_names("year")
        .groupBy("year")
        .agg(_hll_sketch("name").alias("companies"))
    )
    return (
        dashboard.yearly_trend()
        .join(inventor_sketches, "year")
        .join(company_sketches, "year")
    )


def estimate_ranges(summaries: DataFrame) -> DataFrame:
    """Estimate the summary metrics for every year range using only the output of :func:`year_summaries`."""
    by_year = summaries.withColumn("year_to", F.col("year").cast("int"))
    range_window = ranges.expanding_range_window()
    return (
        ranges.all_year_ranges(year_bounds(summaries))
        .join(by_year, "year_to", "left")
        .select(
            "year_from",
            "year_to",
            F.sum("patent_count").over(range_window).alias("total_patents"),
            F.hll_sketch_estimate(
                F.hll_union_agg("inventors").over(range_window)
            ).alias("unique_inventors"),
            F.hll_sketch_estimate(
                F.hll_union_agg("companies").over(range_window)
            ).alias("unique_companies"),
        )
        .fillna(0)
    )


def approx_range_metrics(
    spark: SparkSession, location: Location, output_dir: str | None = None
) -> DataFrame:
    """Write compact yearly summaries to ``output_dir`` and use them to estimate the metrics for every year range."""
    store = Store(spark, output_dir)
    with store.revise() as revision:
        revision.replace(
            "year_summaries", year_summaries(open_warehouse(spark, location))
        )
    return estimate_ranges(store.read("year_summaries"))


def approx_company_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate patent and inventor counts per company, shuffling sketches instead of company-inventor pairs."""
    warehouse = open_warehouse(spark, location)
    holdings = warehouse.holdings()
    mentions = filter_identified_links(warehouse.inventor_mentions, "inventor_id")
    joined = fanout_join(
        mentions, holdings, "patent_id", "inner", mentions, warehouse.company_mentions
    )
    estimate = F.hll_sketch_estimate(_hll_sketch("inventor_id"))
    inventor_counts = joined.groupBy("company_id").agg(
        estimate.alias("inventor_estimate")
    )
    patent_counts = holdings.groupBy("company_id").agg(
        F.count("*").alias("patent_estimate")
    )
    return patent_counts.join(inventor_counts, "company_id", "left").fillna(0)


def approx_productivity_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of patents per inventor for each country."""
    warehouse = open_warehouse(spark, location)
    by_inventor = counts.count_patents_by(
        filter_identified_links(warehouse.inventor_links, "inventor_id"), "inventor_id"
    )
    quantiles = F.percentile_approx(
        "patent_count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        by_inventor.join(warehouse.inventors, "inventor_id")
        .groupBy("country")
        .agg(
            F.count("*").alias("inventors"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("patent_count").alias("max_patents"),
        )
    )
