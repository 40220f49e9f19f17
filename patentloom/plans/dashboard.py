"""Dashboard queries.

The panels summarize the *frame*: a denormalized table that joins every patent in a year range to each of its inventors
and each spelling of each of its companies. That join is far larger than its inputs, so the panels are computed from
inventor links and company links separately, and the frame is built only on request. For a stored warehouse, only the
partitions of the selected years are read, for both links and patents.
"""

from contextlib import suppress
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.errors import ConflictError
from patentloom.functions.dates import DEFAULT_YEARS, year_between
from patentloom.functions.shares import format_percent
from patentloom.operators import ranges
from patentloom.operators.joins import (
    fanout_join,
    pad_missing_keys,
    scan_join,
    skew_join,
    union_all,
)
from patentloom.operators.ranking import top_n
from patentloom.placeholders import UNKNOWN, UNKNOWN_ASSIGNEE, UNKNOWN_INVENTOR
from patentloom.plans.counts import TOP_N, count_patents_by
from patentloom.storage import files
from patentloom.storage.scratch import materialize, get_app_scratch_folder
from patentloom.storage.store import Store
from patentloom.warehouse.build import get_or_build_warehouse
from patentloom.warehouse.model import Location, Warehouse, open_warehouse

YearRange = tuple[int, int]

_METRIC_LABELS = {
    "total_patents": "Total Patents",
    "unique_inventors": "Unique Inventors",
    "unique_companies": "Unique Companies",
}


def year_bounds(rows: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum ``year``, or the default range if no row has a year."""
    year = F.col("year").cast("int")
    first, last = map(F.lit, DEFAULT_YEARS)
    return rows.agg(
        F.coalesce(F.min(year), first).alias("min_year"),
        F.coalesce(F.max(year), last).alias("max_year"),
    )


class Dashboard:
    """Panel queries for an inclusive year range, or for all dated patents if no range is given."""

    # Placeholder values excluded from the inventor and country rankings.
    _hidden = {"inventor_name": UNKNOWN_INVENTOR, "country": UNKNOWN}

    def __init__(self, warehouse: Warehouse, years: YearRange | None = None):
        self.in_range = (
            year_between(F.col("year"), *years) if years else F.col("year").isNotNull()
        )
        self.warehouse = warehouse.of_years(self.in_range) or warehouse
        self._has_other_years = self.warehouse is warehouse

    @cached_property
    def patents(self) -> DataFrame:
        """The patents in the selected year range."""
        return self.warehouse.patent_headers.filter(self.in_range)

    def _padded(self, mentions: DataFrame) -> DataFrame:
        """Add a row with a null id for each patent in the frame that has no mentions."""
        return pad_missing_keys(mentions, self.patents.select("patent_id"), "patent_id")

    def _of_frame(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Filter ``rows`` to the patents in the frame and add the given patent columns."""
        if not columns and not self._has_other_years:
            return rows.dropna(subset="patent_id")
        return scan_join(rows, self.patents.select("patent_id", *columns), "patent_id")

    def _links(self, mentions: DataFrame, *columns: str) -> DataFrame:
        return self._of_frame(self._padded(mentions), *columns)

    def _with_inventors(self, links: DataFrame) -> DataFrame:
        inventors = self.warehouse.distinct_inventors.withColumnRenamed(
            "name", "inventor_name"
        )
        joined = skew_join(links, inventors, "inventor_id", "left")
        return joined.fillna({"inventor_name": UNKNOWN_INVENTOR, "country": UNKNOWN})

    def frame(self) -> DataFrame:
        """Build the denormalized table, filling missing inventors, companies and countries with placeholders."""
        warehouse = self.warehouse
        mentions = warehouse.inventor_mentions, warehouse.company_mentions
        company_links = self._links(warehouse.company_mentions, "title", "year")
        joined = fanout_join(
            self._inventor_entries(), company_links, "patent_id", "inner", *mentions
        )
        companies = warehouse.companies.withColumnRenamed("name", "company_name")
        # Company spellings cause the largest fan-out, so join them after the last shuffle.
        return (
            fanout_join(
                joined, companies, "company_id", "left", like=warehouse.company_mentions
            )
            .select(
                "patent_id", "title", "year", "inventor_name", "company_name", "country"
            )
            .fillna(UNKNOWN_ASSIGNEE, "company_name")
        )

    def inventor_names(self, *columns: str) -> DataFrame:
        """Return every inventor ``name`` in the frame with the given patent columns. Names may repeat."""
        ids = (
            self._links(self.warehouse.inventor_mentions, *columns)
            .drop("patent_id")
            .distinct()
        )
        return ids.join(self.warehouse.inventor_names, "inventor_id", "left").fillna(
            UNKNOWN_INVENTOR, "name"
        )

    def company_names(self, *columns: str) -> DataFrame:
        """Return every company ``name`` in the frame with the given patent columns. Names may repeat."""
        ids = (
            self._links(self.warehouse.company_mentions, *columns)
            .drop("patent_id")
            .distinct()
        )
        return ids.join(self.warehouse.companies, "company_id", "left").fillna(
            UNKNOWN_ASSIGNEE, "name"
        )

    def _metrics(self, unique_inventors: DataFrame) -> DataFrame:
        return self.patents.agg(
            F.count("patent_id").alias("total_patents")
        ).withColumns(
            {
                "unique_inventors": unique_inventors.scalar(),
                "unique_companies": self.company_names()
                .agg(F.count_distinct("name"))
                .scalar(),
            }
        )

    def metrics(self) -> DataFrame:
        """Return one row with the distinct counts of patents, inventor names and company names."""
        return self._metrics(self.inventor_names().agg(F.count_distinct("name")))

    def _inventor_entries(self) -> DataFrame:
        return self._with_inventors(self._links(self.warehouse.inventor_mentions))

    def _leaders(
        self, counts: DataFrame, label_column: str, limit: int = TOP_N
    ) -> DataFrame:
        df = (
            counts.filter(F.col(label_column) != self._hidden[label_column])
            if label_column in self._hidden
            else counts
        )
        return top_n(df, limit, "patent_count", label_column)

    def top_inventors(self, limit: int = TOP_N) -> DataFrame:
        """Return the top inventor names by patent count.

        ``chart_order`` sorts the highest count last, which places it at the top of a bar chart.
        """
        top_names = self._leaders(
            count_patents_by(self._inventor_entries(), "inventor_name"),
            "inventor_name",
            limit,
        )
        chart_window = Window.orderBy("patent_count", F.desc("inventor_name"))
        return top_names.withColumn("chart_order", F.row_number().over(chart_window))

    def country_share(self, limit: int = TOP_N) -> DataFrame:
        """Return the top countries by patent count, each with its share of their combined total."""
        return _with_shares(
            self._leaders(
                count_patents_by(self._inventor_entries(), "country"), "country", limit
            )
        )

    def yearly_trend(self) -> DataFrame:
        """Count the patents in the frame by year."""
        return self.patents.groupBy("year").agg(
            F.count("patent_id").alias("patent_count")
        )

    def panels(self) -> DataFrame:
        """Return all four panels as rows of ``panel, label, amount, share``.

        Three of them aggregate the inventor links, the largest table, and share a single scan of it.
        """
        unpivot_expr = "stack(2, 'inventor_name', inventor_name, 'country', country) AS (kind, label)"
        labels = self._inventor_entries().selectExpr("patent_id", unpivot_expr)
        counts = materialize(count_patents_by(labels, "kind", "label"))
        by_name, by_country = (
            counts.filter(F.col("kind") == kind).withColumnRenamed("label", kind)
            for kind in ("inventor_name", "country")
        )
        metrics = self._metrics(by_name.agg(F.count("*"))).withColumnsRenamed(
            _METRIC_LABELS
        )
        countries = _with_shares(self._leaders(by_country, "country"))
        return union_all(
            [
                _format_panel(
                    "metric",
                    metrics.unpivot([], None, "label", "amount"),
                    "label",
                    "amount",
                ),
                _format_panel(
                    "inventor",
                    self._leaders(by_name, "inventor_name"),
                    "inventor_name",
                    "patent_count",
                ),
                _format_panel(
                    "country", countries, "country", "patents", F.col("share")
                ),
                _format_panel("year", self.yearly_trend(), "year", "patent_count"),
            ]
        )


class LegacyDashboard(Dashboard):
    """Legacy dashboard. Its frame inner-joins links to inventors and companies, and its rankings keep placeholders."""

    _hidden = {}

    def __init__(self, warehouse: Warehouse, years: YearRange | None = None):
        super().__init__(warehouse, years or DEFAULT_YEARS)

    @cached_property
    def _complete_links(self) -> DataFrame:
        """The in-range relationships that match both an inventor and a company, materialized once for all panels."""
        warehouse = self.warehouse
        dated_patents = warehouse.patent_headers.filter(self.in_range).select(
            "patent_id", "year"
        )
        links = skew_join(warehouse.relationships, dated_patents, "patent_id")
        links = skew_join(
            links,
            warehouse.inventors.select("inventor_id").distinct(),
            "inventor_id",
            "left_semi",
        )
        return materialize(
            skew_join(links, warehouse.company_ids, "company_id", "left_semi")
        )

    @cached_property
    def patents(self) -> DataFrame:
        return self._complete_links.select("patent_id", "year").distinct()

    def _links(self, mentions: DataFrame, *columns: str) -> DataFrame:
        return self._complete_links.select(*mentions.columns, *columns)

    def _inventor_entries(self) -> DataFrame:
        return self._with_inventors(self._complete_links)

    def frame(self) -> DataFrame:
        warehouse = self.warehouse
        inventors = warehouse.inventors.withColumnRenamed("name", "inventor_name")
        companies = warehouse.companies.withColumnRenamed("name", "company_name")
        patent_ids = warehouse.patent_headers.filter(self.in_range).select("patent_id")
        links = materialize(
            skew_join(warehouse.relationships, patent_ids, "patent_id", "left_semi")
        )
        joined = fanout_join(links, inventors, "inventor_id", "inner", like=links)
        joined = fanout_join(joined, companies, "company_id", "inner", like=links)
        # Abstracts are by far the widest column, so join them last to avoid shuffling a copy per link.
        patents = warehouse.patents.filter(self.in_range)
        columns = [*patents.columns, "inventor_name", "company_name", "country"]
        return skew_join(joined, patents, "patent_id").select(*columns)


def _with_shares(countries: DataFrame) -> DataFrame:
    count = F.col("patent_count")
    share = format_percent(count, F.sum(count).over(Window.partitionBy()))
    return countries.select("country", count.alias("patents"), share.alias("share"))


def _format_panel(
    name: str, rows: DataFrame, label: str, amount: str, share: Column | None = None
) -> DataFrame:
    return rows.select(
        F.lit(name).alias("panel"),
        F.col(label).cast("string").alias("label"),
        F.col(amount).alias("amount"),
        F.lit(share).cast("string").alias("share"),
    )


def _create_dashboard(warehouse: Warehouse, years: YearRange | None) -> Dashboard:
    return (LegacyDashboard if warehouse.is_legacy else Dashboard)(warehouse, years)


def dashboard_year_bounds(spark: SparkSession, location: Location) -> DataFrame:
    """Return the minimum and maximum patent year, used as the bounds of the year filter."""
    return year_bounds(open_warehouse(spark, location).patent_headers)


def dashboard_frame(
    spark: SparkSession, location: Location, years: YearRange | None = None
) -> DataFrame:
    """Return every patent in the range joined to each of its inventors and company spellings."""
    return _create_dashboard(open_warehouse(spark, location), years).frame()


def legacy_dashboard_frame(
    spark: SparkSession, location: Location, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the legacy denormalized table: patents in the range that match both an inventor and a company."""
    return LegacyDashboard(open_warehouse(spark, location, legacy=True), years).frame()


def dashboard_metrics(
    spark: SparkSession, location: Location, years: YearRange | None = None
) -> DataFrame:
    """Return the summary metrics: distinct counts of patents, inventor names and company names in the range."""
    return _create_dashboard(open_warehouse(spark, location), years).metrics()


def dashboard_top_inventors(
    spark: SparkSession, location: Location, years: YearRange | None = None
) -> DataFrame:
    """Return bar chart data: the top inventor names by patent count in the range."""
    return _create_dashboard(open_warehouse(spark, location), years).top_inventors()


def dashboard_country_share(
    spark: SparkSession, location: Location, years: YearRange | None = None
) -> DataFrame:
    """Return the top countries by patent count in the range, each with its share of their combined total."""
    return _create_dashboard(open_warehouse(spark, location), years).country_share()


def dashboard_yearly_trend(
    spark: SparkSession, location: Location, years: YearRange | None = None
) -> DataFrame:
    """Return line chart data: the distinct patent count for each year in the range."""
    return (
        _create_dashboard(open_warehouse(spark, location), years)
        .yearly_trend()
        .orderBy("year")
    )


def dashboard_all_ranges(spark: SparkSession, location: Location) -> DataFrame:
    """Compute exact summary metrics for every selectable year range in a single pass over the links."""
    dashboard = Dashboard(open_warehouse(spark, location))
    yearly_counts = dashboard.yearly_trend()
    appearances = [
        yearly_counts.selectExpr(
            "0 AS year_from",
            "CAST(year AS INT) AS year_to",
            "patent_count AS total_patents",
        ),
        ranges.count_first_appearances(
            dashboard.inventor_names("year"), "name", "unique_inventors"
        ),
        ranges.count_first_appearances(
            dashboard.company_names("year"), "name", "unique_companies"
        ),
    ]
    return ranges.count_distinct_per_range(appearances, year_bounds(yearly_counts))


def dashboard_refresh(
    spark: SparkSession,
    location: Location,
    years: YearRange | None = None,
    cache_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Return all four panels from the stored warehouse for a year range, defaulting to its full range.

    Results are cached in ``cache_dir`` (by default inside the warehouse folder) and shared across sessions until the
    warehouse changes. A warehouse built from a source folder is cached in ``cache_dir`` if given, otherwise in the
    application's scratch space, and is invalidated when a source file's path, size or modification time changes.
    """
    warehouse = get_or_build_warehouse(
        spark,
        location,
        legacy,
        reuse_dir=cache_dir or get_app_scratch_folder(spark, "dashboard"),
    )
    cache_dir = cache_dir or files.join(warehouse.store.root, "dashboard")
    result_dir = files.join(
        cache_dir,
        warehouse.store.identity,
        f"{years[0]}-{years[1]}" if years else "default",
    )
    if "panels" not in (cache := Store(spark, result_dir)):
        if not years and not warehouse.is_legacy:
            years = tuple(year_bounds(warehouse.patent_headers).first())
        # If another session cached the same request concurrently, ignore the conflict and use its result.
        with suppress(ConflictError), cache.revise() as revision:
            revision.replace("panels", _create_dashboard(warehouse, years).panels())
    return Store(spark, result_dir).read("panels")


def legacy_dashboard_refresh(
    spark: SparkSession,
    location: Location,
    years: YearRange | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return all four panels from the legacy warehouse."""
    return dashboard_refresh(spark, location, years, cache_dir, legacy=True)
