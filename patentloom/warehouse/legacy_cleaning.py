"""Cleaning rules for the legacy dump layout: typed dates, dimensions without deduplication and a single link table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import parse_day
from patentloom.functions.names import full_name, strip_white_space
from patentloom.operators.joins import fanout_join, pad_missing_keys
from patentloom.operators.pairs import cross_join_arrays
from patentloom.placeholders import UNKNOWN, UNKNOWN_ASSIGNEE, UNKNOWN_ID
from patentloom.warehouse.cleaning import (
    filter_known_patents,
    extract_candidate_links,
    with_years,
)


def clean_legacy_patents(patents: DataFrame) -> DataFrame:
    """Parse the filing date, derive an integer year and fill null titles with a placeholder."""
    parsed = patents.withColumn("filing_date", parse_day(F.col("filing_date")))
    return parsed.withColumn("year", F.year("filing_date")).fillna(UNKNOWN, "title")


def clean_legacy_inventors(inventors: DataFrame) -> DataFrame:
    """Build full names and fill null countries, keeping rows with duplicate or null ids."""
    name = full_name(F.col("name_first"), F.col("name_last"), trim=strip_white_space)
    return inventors.select("inventor_id", name.alias("name"), "country").fillna(
        UNKNOWN, "country"
    )


def clean_legacy_companies(assignees: DataFrame) -> DataFrame:
    """Drop companies with a null id and fill null names with a placeholder."""
    return assignees.dropna(subset="company_id").fillna(UNKNOWN_ASSIGNEE, "name")


def links_from_files(
    inventor_links: DataFrame,
    company_links: DataFrame,
    patents: DataFrame,
    dated: bool = False,
) -> DataFrame:
    """Return the distinct inventor-company pairs of each known patent, filling a missing side with 'UNKNOWN'.

    If ``dated``, add the patent's ``year``, looked up before the fan-out join. This requires unique ids in ``patents``.
    """
    inventors = extract_candidate_links(inventor_links, "inventor_id").distinct()
    companies = extract_candidate_links(company_links, "company_id").distinct()
    padded_inventors = pad_missing_keys(
        inventors, companies.select("patent_id").distinct(), "patent_id"
    )
    padded_companies = pad_missing_keys(
        companies, inventors.select("patent_id").distinct(), "patent_id"
    )
    matched_companies = (
        with_years(padded_companies, patents)
        if dated
        else filter_known_patents(padded_companies, patents)
    )
    return fanout_join(
        padded_inventors,
        matched_companies,
        "patent_id",
        "inner",
        inventor_links,
        company_links,
    ).fillna(UNKNOWN_ID)


def _split_distinct_ids(column: str) -> Column:
    return F.array_distinct(F.split(F.coalesce(column, F.lit("")), r"\|"))


def links_from_lists(applications: DataFrame, patents: DataFrame) -> DataFrame:
    """Return the distinct pairs from each row's two pipe-separated id lists. Empty elements are kept as empty ids."""
    id_arrays = filter_known_patents(applications, patents).select(
        "patent_id",
        _split_distinct_ids("inventor_ids").alias("inventor_id"),
        _split_distinct_ids("company_ids").alias("company_id"),
    )
    return cross_join_arrays(id_arrays, "inventor_id", "company_id").distinct()
