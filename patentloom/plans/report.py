"""The periodic report: its tables, JSON document and console summary, and the job that writes them."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.shares import percent, format_percent
from patentloom.operators.joins import filter_by_keys
from patentloom.operators.ranking import number_rows, top_n_with_position, top_n
from patentloom.plans import catalog, counts
from patentloom.plans.counts import TOP_N
from patentloom.plans.previews import SAMPLE_SIZE, outer_preview
from patentloom.session import run_concurrently
from patentloom.storage import files
from patentloom.storage.delimited import write_delimited
from patentloom.storage.scratch import materialize
from patentloom.storage.store import Store
from patentloom.warehouse.build import get_or_build_warehouse
from patentloom.warehouse.cleaning import filter_identified_links
from patentloom.warehouse.model import Location, Warehouse, open_warehouse

DOCUMENT = "report.json"
_SUMMARY_ENTRIES = 5


def _top_ids_with_names(
    links: DataFrame,
    names: DataFrame,
    id_column: str,
    limit: int,
    exclude_unknown: bool,
) -> DataFrame:
    """Return the top ids by patent count with their ``position``, one row per ``name`` (null if there is none)."""
    id_counts = counts.count_patents_by(
        filter_identified_links(links, id_column) if exclude_unknown else links,
        id_column,
    )
    top_ids = top_n_with_position(id_counts, limit, "patent_count", id_column)
    return top_ids.join(
        filter_by_keys(names, top_ids, id_column, limit), id_column, "left"
    )


def _company_spellings(
    warehouse: Warehouse, limit: int = TOP_N, exclude_unknown: bool = False
) -> DataFrame:
    top_ids = _top_ids_with_names(
        warehouse.company_links,
        warehouse.companies,
        "company_id",
        limit,
        exclude_unknown,
    )
    return top_ids.select(
        F.col("name").alias("company_name"),
        "patent_count",
        F.col("position").alias("id_position"),
    )


def report_top_inventors(
    spark: SparkSession,
    location: Location,
    limit: int = TOP_N,
    exclude_unknown: bool = False,
) -> DataFrame:
    """Return the top inventors by patent count, with name and rank. Ids that share a name are ranked separately.

    All mentions without an id are ranked as one unnamed inventor, unless ``exclude_unknown`` is set.
    """
    warehouse = open_warehouse(spark, location)
    top_ids = _top_ids_with_names(
        warehouse.inventor_links,
        warehouse.inventor_names,
        "inventor_id",
        limit,
        exclude_unknown,
    )
    return top_ids.selectExpr(
        "name AS inventor_name", "patent_count", "CAST(position AS BIGINT) AS rank"
    )


def report_top_companies(
    spark: SparkSession,
    location: Location,
    limit: int = TOP_N,
    exclude_unknown: bool = False,
) -> DataFrame:
    """Return the top companies by patent count, one row per name variant. ``limit`` applies to ids, not rows.

    All mentions without an id are ranked as one unnamed company, unless ``exclude_unknown`` is set.
    """
    name_variants = _company_spellings(
        open_warehouse(spark, location), limit, exclude_unknown
    )
    return number_rows(name_variants, "id_position", "company_name").drop("id_position")


def report_country_share(
    spark: SparkSession, location: Location, limit: int = TOP_N
) -> DataFrame:
    """Return the top countries by patent count, with their share of all patents and, as a pie label, of those shown."""
    warehouse = open_warehouse(spark, location)
    patent_count = F.col("patent_count")
    top_countries = top_n(
        counts.patents_per_country(warehouse.inventor_links, warehouse),
        limit,
        "patent_count",
        "country",
    )
    return top_countries.withColumns(
        {
            "share_percent": F.bround(
                percent(patent_count, counts.total_patents(warehouse)), 2
            ),
            "pie_label": format_percent(
                patent_count, F.sum(patent_count).over(Window.partitionBy())
            ),
        }
    )


def report_prolific_by_country(
    spark: SparkSession, location: Location, threshold: int = catalog.PROLIFIC_THRESHOLD
) -> DataFrame:
    """Return prolific inventor counts by country, using the report's column names."""
    return catalog.prolific_by_country(spark, location, threshold).toDF(
        "country", "num_prolific", "total_patents"
    )


def report_join_sample(
    spark: SparkSession, location: Location, limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a preview of patents joined to their inventors and companies, including patents missing either."""
    return outer_preview(open_warehouse(spark, location), limit)


@dataclass(frozen=True)
class Report:
    """The tables of one report. Rankings are ordered by ``patent_count`` descending, with ``tie`` as the tiebreaker."""

    total: DataFrame
    inventors: DataFrame
    companies: DataFrame
    countries: DataFrame
    trend: DataFrame

    @classmethod
    def over(cls, warehouse: Warehouse) -> "Report":
        """Build a warehouse's report. The current layout ranks by id; the legacy layout by name, like the catalog."""
        spark = warehouse.spark
        if warehouse.is_legacy:
            inventors = catalog.top_inventors_by_name(spark, warehouse).withColumn(
                "tie", F.col("inventor_name")
            )
            companies = catalog.top_companies_by_name(spark, warehouse).withColumn(
                "tie", F.col("company_name")
            )
            countries = catalog.country_share(spark, warehouse)
        else:
            inventors = report_top_inventors(spark, warehouse).withColumnRenamed(
                "rank", "tie"
            )
            companies = _company_spellings(warehouse).withColumn(
                "tie", F.struct("id_position", "company_name")
            )
            countries = report_country_share(spark, warehouse)
        total = warehouse.patent_headers.agg(F.count("*").alias("total_patents"))
        trend = catalog.yearly_trend(spark, warehouse)
        return cls(
            total,
            inventors,
            companies,
            countries.withColumn("tie", F.col("country")),
            trend,
        )

    def document(self) -> DataFrame:
        """Return a single row with the patent total and the top entries of each ranking."""
        return self.total.withColumns(
            {
                "top_inventors": _top_entries(
                    self.inventors, name="inventor_name", patents="patent_count"
                ),
                "top_companies": _top_entries(
                    self.companies, name="company_name", patents="patent_count"
                ),
                "top_countries": _top_entries(
                    self.countries, country="country", share="share_percent"
                ),
            }
        )

    def deliver(self, output: Store) -> DataFrame:
        """Write the JSON document and the three CSV reports as one version of ``output``; return the document."""
        spark = output.spark
        rankings = (self.inventors, self.companies, self.countries)
        inventors, companies, countries = run_concurrently(
            spark, *(partial(materialize, df) for df in rankings)
        )
        document = replace(
            self, inventors=inventors, companies=companies, countries=countries
        ).document()
        json_df = document.select(
            F.to_json(F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"})
        )
        csv_reports = {
            "top_inventors": _sort_by_patent_count(inventors).select(
                "inventor_name", "patent_count"
            ),
            "top_companies": _sort_by_patent_count(companies).select(
                "company_name", "patent_count"
            ),
            "yearly_trend": self.trend,
        }
        with output.revise() as revision:
            run_concurrently(
                spark,
                lambda: files.write_text(
                    spark, revision.new_path(DOCUMENT), json_df.first()[0] + "\n"
                ),
                *(
                    partial(write_delimited, df, revision.new_path(name))
                    for name, df in csv_reports.items()
                ),
            )
        return spark.read.schema(document.schema).json(
            output.path(DOCUMENT), multiLine=True, mode="FAILFAST"
        )


def _sort_by_patent_count(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.desc("patent_count"), "tie")


def _top_entries(rows: DataFrame, **fields: str) -> Column:
    entry = F.struct(
        *(F.col(column).alias(field) for field, column in fields.items())
    ).alias("entry")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("patent_count"), "tie", entry))
    )
    return (
        _sort_by_patent_count(rows).limit(TOP_N).agg(sorted_entries["entry"]).scalar()
    )


def summary_lines(document: DataFrame) -> DataFrame:
    """Format a report document as numbered summary lines. Null names are rendered as 'nan'."""

    def format_section(
        heading: str, entries: str, label_field: str, value_field: str, unit: str = ""
    ) -> Column:
        def format_entry(entry: Column) -> Column:
            name = F.coalesce(entry[label_field], F.lit("nan"))
            value = entry[value_field].cast("string")
            return F.concat(F.lit("  "), name, F.lit(" - "), value, F.lit(unit))

        return F.concat(
            F.array(F.lit(heading)),
            F.transform(F.slice(entries, 1, _SUMMARY_ENTRIES), format_entry),
        )

    lines = F.concat(
        F.array(
            F.concat(F.lit("Total Patents: "), F.format_number("total_patents", 0))
        ),
        format_section("Top Inventors:", "top_inventors", "name", "patents"),
        format_section("Top Companies:", "top_companies", "name", "patents"),
        format_section(
            "Top Countries (by inventor nationality):",
            "top_countries",
            "country",
            "share",
            "% share",
        ),
    )
    return document.select(F.posexplode(lines)).select(
        (F.col("pos") + 1).alias("line_no"), F.col("col").alias("line")
    )


def report_console_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Return the report's text summary: the patent total and the top five inventors, companies and countries."""
    return summary_lines(Report.over(open_warehouse(spark, location)).document())


def report_bundle(
    spark: SparkSession,
    location: Location,
    output_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Write the report for the stored warehouse as JSON and CSV, print its summary and return the document."""
    document = Report.over(get_or_build_warehouse(spark, location, legacy)).deliver(
        Store(spark, output_dir)
    )
    print("\n".join(row["line"] for row in summary_lines(document).collect()))
    return document


def legacy_report_bundle(
    spark: SparkSession, location: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the report for the legacy-layout warehouse."""
    return report_bundle(spark, location, output_dir, legacy=True)
