"""Preview the first rows of the patent-inventor-company join without computing the full join.

The first patents are joined to one table at a time. Each table is filtered to the current join keys, so a preview reads
only a few pages of a stored warehouse, regardless of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import MAX_BROADCAST_ROWS, skew_join
from patentloom.operators.probes import KeyFilter
from patentloom.storage.scratch import Snapshot
from patentloom.warehouse.model import Warehouse

SAMPLE_SIZE = 100
_COLUMNS = ["patent_id", "title", "inventor_name", "company_name"]
_SORT_COLUMNS = ["patent_id", "inventor_id", "company_id", "company_name"]

# Inner joins drop unmatched rows, so fetch a multiple of the limit and retry with a larger one if needed.
_OVERFETCH_FACTORS = (2, 20)


def _get_name_lookups(
    warehouse: Warehouse, links: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the inventor and company name lookups, optionally pruned to the ids that ``links`` may reference."""

    def get_lookup(table: str, key: str, name_column: str) -> DataFrame:
        df = (
            getattr(warehouse, table)
            if links is None
            else warehouse.rows_among(table, KeyFilter(links, key))
        )
        return df.select(key, F.col("name").alias(name_column))

    inventors = "inventors" if warehouse.is_legacy else "inventor_names"
    return get_lookup(inventors, "inventor_id", "inventor_name"), get_lookup(
        "companies", "company_id", "company_name"
    )


def _first_rows(df: DataFrame, limit: int) -> DataFrame:
    return df.orderBy(
        *(column for column in _SORT_COLUMNS if column in df.columns)
    ).limit(limit)


def _materialise(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Materialize a DataFrame of at most ``max_rows`` rows and return it with its row count.

    Only small results are collected to the driver.
    """
    if max_rows > MAX_BROADCAST_ROWS:
        snapshot = Snapshot(df, count=F.count("*"))
        return snapshot.rows, snapshot.figures["count"]
    arrow_table = df.toArrow()
    return df.sparkSession.createDataFrame(arrow_table), len(arrow_table)


def _first_patents(warehouse: Warehouse, limit: int) -> DataFrame:
    patents = warehouse.patent_headers.select("patent_id", "title")
    patent_id = F.col("patent_id")
    if warehouse.leading_id is not None:
        candidates = patents.filter(
            patent_id.isNull() | (patent_id <= warehouse.leading_id)
        )
        df, row_count = _materialise(_first_rows(candidates, limit), limit)
        if row_count == limit:
            return df
    return _materialise(_first_rows(patents, limit), limit)[0]


def _join_first_patents(warehouse: Warehouse, how: str, limit: int) -> DataFrame:
    """Join the first patents to each table in turn, truncating to ``limit`` rows after every join."""

    def join_and_limit(df: DataFrame, *tables: DataFrame) -> DataFrame:
        for table in tables:
            df = _first_rows(df.join(table, table.columns[0], how), limit)
        return df

    patents = _first_patents(warehouse, limit)
    key_filter = KeyFilter(patents, "patent_id")
    link_tables = (
        ["relationships"]
        if warehouse.is_legacy
        else ["inventor_mentions", "company_mentions"]
    )
    links = _materialise(
        join_and_limit(
            patents, *(warehouse.rows_among(t, key_filter) for t in link_tables)
        ),
        limit,
    )[0]
    return join_and_limit(links, *_get_name_lookups(warehouse, links))


def outer_preview(warehouse: Warehouse, limit: int) -> DataFrame:
    """Return the first rows of the left join, which keeps patents without inventors or companies."""
    return _join_first_patents(warehouse, "left", limit).select(*_COLUMNS)


def inner_preview(warehouse: Warehouse, limit: int) -> DataFrame:
    """Return the first rows of the inner join, joining the full tables only if the first patents yield too few."""
    for factor in _OVERFETCH_FACTORS:
        df, row_count = _materialise(
            _join_first_patents(warehouse, "inner", limit * factor), limit * factor
        )
        if row_count >= limit:
            break
    else:
        inventors, companies = _get_name_lookups(warehouse)
        df = skew_join(warehouse.relationships, warehouse.patent_headers, "patent_id")
        df = skew_join(skew_join(df, inventors, "inventor_id"), companies, "company_id")
    return _first_rows(df, limit).select(*_COLUMNS)
