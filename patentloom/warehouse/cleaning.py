"""Cleaning rules. Inputs use the column names in :mod:`patentloom.sources.layouts` and null for missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import parse_day
from patentloom.functions.names import full_name
from patentloom.operators.joins import scan_join, skew_join
from patentloom.placeholders import NO_ABSTRACT, UNKNOWN, UNKNOWN_ASSIGNEE, UNKNOWN_ID

MENTION_KEY = ["patent_id", "assignee_sequence"]
INVENTOR_PARTS = ["name_first", "name_last", "stated_country"]


def normalise_dates(patents: DataFrame) -> DataFrame:
    """Normalise ``filing_date`` to a yyyy-MM-dd string and add its ``year``. Both are null for invalid dates."""
    filing_date = F.col("filing_date")
    parsed = patents.withColumn("filing_date", parse_day(filing_date))
    return parsed.withColumns(
        {
            "filing_date": filing_date.cast("string"),
            "year": F.year(filing_date).cast("string"),
        }
    )


def attach_abstracts(patents: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Add each patent's ``abstract``, or a placeholder if it has none."""
    return patents.join(abstracts, "patent_id", "left").fillna(NO_ABSTRACT, "abstract")


def attach_mention_countries(
    mentions: DataFrame, locations: DataFrame | None
) -> DataFrame:
    """Add ``stated_country`` to each inventor mention from its location, or null if there is no match."""
    if locations is None:
        return mentions.withColumn("stated_country", F.lit(None).cast("string"))
    return skew_join(
        mentions,
        locations.withColumnRenamed("country", "stated_country"),
        "location_id",
        "left",
    )


def with_inventor_labels(inventors: DataFrame) -> DataFrame:
    """Derive ``name`` and ``country`` from the ``INVENTOR_PARTS`` columns."""
    name = full_name(F.col("name_first"), F.col("name_last"))
    return inventors.withColumns(
        {"name": name, "country": F.coalesce("stated_country", F.lit(UNKNOWN))}
    )


def deduplicate_inventors(mentions: DataFrame) -> DataFrame:
    """Return one row per inventor id, including null, with the per-column maximum of first name, last name and country.

    These columns are kept alongside ``name`` and ``country``, so the result can be re-aggregated with later mentions.
    """
    inventors = mentions.groupBy("inventor_id").agg(
        *(F.max(column).alias(column) for column in INVENTOR_PARTS)
    )
    return with_inventor_labels(inventors).select(
        "inventor_id", "name", "country", *INVENTOR_PARTS
    )


def printed_names(assignees: DataFrame, names: DataFrame | None) -> DataFrame:
    """Join each assignee row that has a ``company_id`` to every distinct raw ``name`` for its mention.

    Names are deduplicated first, since duplicates on both sides of the join would multiply rows.
    """
    mentions = assignees.select(*MENTION_KEY, "company_id").dropna()
    if names is None:
        return mentions.withColumn("name", F.lit(None).cast("string")).limit(0)
    return skew_join(mentions, names.dropna().distinct(), MENTION_KEY)


def deduplicate_companies(assignees: DataFrame, raw_names: DataFrame) -> DataFrame:
    """Return one row per company id and name variant. The null id and ids without a name get a placeholder name.

    A single grouping sets aggregation yields both the name variants and whether each id has any.
    """
    rows = raw_names.select("company_id", "name").unionByName(
        assignees.select("company_id"), allowMissingColumns=True
    )
    grouped = rows.groupingSets(
        [["company_id", "name"], ["company_id"]], "company_id", "name"
    )
    flagged = grouped.agg(
        ((F.grouping("name") == 1) & (F.count("name") == 0)).alias("nameless")
    )
    return (
        flagged.filter("name IS NOT NULL OR nameless")
        .drop("nameless")
        .fillna(UNKNOWN_ASSIGNEE, "name")
    )


def extract_candidate_links(mentions: DataFrame, id_column: str) -> DataFrame:
    """Select ``patent_id`` and ``id_column``, filling nulls in the latter with a placeholder. Duplicates are kept."""
    return mentions.select("patent_id", id_column).fillna(UNKNOWN_ID, id_column)


def filter_identified_links(links: DataFrame, id_column: str) -> DataFrame:
    """Keep the links whose ``id_column`` is neither null nor the placeholder id."""
    return links.filter(F.col(id_column) != UNKNOWN_ID)


def union_links(inventor_links: DataFrame, company_links: DataFrame) -> DataFrame:
    """Union both link tables into the columns ``side`` ('inventor' or 'assignee'), ``patent_id`` and ``linked_id``."""
    inventors = inventor_links.selectExpr(
        "'inventor' AS side", "patent_id", "inventor_id AS linked_id"
    )
    return inventors.unionByName(
        company_links.selectExpr(
            "'assignee' AS side", "patent_id", "company_id AS linked_id"
        )
    )


def filter_known_patents(rows: DataFrame, patents: DataFrame) -> DataFrame:
    """Keep the rows whose ``patent_id`` exists in ``patents``, which should be a plain table scan."""
    return scan_join(rows, patents.select("patent_id"), "patent_id", "left_semi")


def find_unknown_patent_ids(rows: DataFrame, patents: DataFrame) -> DataFrame:
    """Return the distinct patent ids in ``rows`` that are missing from ``patents``. Only ids are shuffled."""
    return (
        rows.select("patent_id")
        .dropna()
        .distinct()
        .join(patents.select("patent_id"), "patent_id", "left_anti")
    )


def with_years(links: DataFrame, patents: DataFrame) -> DataFrame:
    """Add the ``year`` partition column, dropping links to unknown patents. Ids in ``patents`` must be unique."""
    return skew_join(links, patents.select("patent_id", "year"), "patent_id")


def patent_years(patents: DataFrame) -> DataFrame:
    """Return the latest ``year`` per ``patent_id``, for patents whose ids have not been checked for uniqueness."""
    return patents.groupBy("patent_id").agg(F.max("year").alias("year"))
