"""Query interface to the warehouse, either stored or derived on the fly from a source folder.

Patent ids are unique, and every link references a patent in the warehouse.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import StorageError
from patentloom.operators.joins import fanout_join, pad_missing_keys, skew_join
from patentloom.operators.probes import KeyFilter
from patentloom.placeholders import UNKNOWN
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import materialize
from patentloom.storage.store import Store
from patentloom.warehouse import cleaning, legacy_cleaning, schema
from patentloom.warehouse.schema import RELATIONSHIPS
from patentloom.warehouse.spark_catalog import register_database

# A build records the highest id among the first LEADING_PATENTS patents, so that previews can skip the rest.
LEADING_PATENTS = 2000
LEADING_NOTE = "last of the leading patents"


class Warehouse(ABC):
    """Base class exposing the cleaned tables and the derived DataFrames that many queries share."""

    spark: SparkSession
    is_legacy = False
    leading_id: str | None = None

    @property
    @abstractmethod
    def patents(self) -> DataFrame:
        """``patent_id, title, filing_date, year, abstract``."""

    @property
    @abstractmethod
    def inventors(self) -> DataFrame:
        """``inventor_id, name, country``."""

    @property
    @abstractmethod
    def companies(self) -> DataFrame:
        """``company_id, name``, with one row per name variant."""

    @property
    @abstractmethod
    def inventor_mentions(self) -> DataFrame:
        """``patent_id, inventor_id``: candidate inventor links, which may reference unknown patents."""

    @property
    @abstractmethod
    def company_mentions(self) -> DataFrame:
        """``patent_id, company_id``: candidate company links, which may reference unknown patents."""

    def known(self, mentions: DataFrame) -> DataFrame:
        """Filter rows derived from the mentions to those that reference a patent in the warehouse."""
        return mentions

    def screened(self, mentions: DataFrame) -> DataFrame:
        """Filter like :meth:`known`, but find unknown patent ids eagerly to avoid a shuffle when there are few."""
        return self.known(mentions)

    def of_years(self, year_filter: Column) -> "Warehouse | None":
        """Filter the patents and links by ``year``, or return None if the links cannot be filtered by year."""
        return None

    def rows_among(self, dataset_name: str, key_filter: KeyFilter) -> DataFrame:
        """Return the rows of the named table or derived DataFrame whose key may match ``key_filter``."""
        return key_filter.narrow(getattr(self, dataset_name), is_sorted=False)

    @property
    def patent_headers(self) -> DataFrame:
        """The patents without the abstract column, which avoids reading it."""
        return self.patents.drop("abstract")

    @property
    def distinct_inventors(self) -> DataFrame:
        """The deduplicated inventors. The legacy layout may contain duplicate rows, which would fan out in joins."""
        return self.inventors.distinct() if self.is_legacy else self.inventors

    @property
    def inventor_names(self) -> DataFrame:
        """``inventor_id, name``, skipping the country lookup."""
        return self.distinct_inventors.select("inventor_id", "name")

    @property
    def inventor_countries(self) -> DataFrame:
        """``inventor_id, country`` of the inventors whose country is known."""
        return self.distinct_inventors.filter(F.col("country") != UNKNOWN).select(
            "inventor_id", "country"
        )

    @property
    def company_ids(self) -> DataFrame:
        """The distinct ``company_id`` values, skipping the name lookup."""
        return self.companies.select("company_id").distinct()

    @cached_property
    def inventor_links(self) -> DataFrame:
        """``patent_id, inventor_id``, including duplicates, with 'UNKNOWN' for a missing id."""
        return self.known(self.inventor_mentions)

    @cached_property
    def company_links(self) -> DataFrame:
        """``patent_id, company_id``, including duplicates, with 'UNKNOWN' for a missing id."""
        return self.known(self.company_mentions)

    @property
    def patent_inventor(self) -> DataFrame:
        """The inventor links under their published column names, ``patent_id, rel_id``."""
        return self.inventor_links.withColumnRenamed("inventor_id", "rel_id")

    @property
    def relationships(self) -> DataFrame:
        """``patent_id, inventor_id, company_id``: inventor links left-joined to company links on ``patent_id``."""
        assignees = pad_missing_keys(
            self.company_mentions, self.patent_headers.select("patent_id"), "patent_id"
        )
        inventors = self.inventor_mentions
        return fanout_join(
            inventors,
            self.known(assignees),
            "patent_id",
            "inner",
            inventors,
            self.company_mentions,
        )

    def dated_patents(self, *columns: str) -> DataFrame:
        """Return ``patent_id`` and the given columns for the patents that have a date."""
        return self.patent_headers.filter(F.col("year").isNotNull()).select(
            "patent_id", *columns
        )

    def inventorships(self, patents: DataFrame | None = None) -> DataFrame:
        """Return the distinct links of identified inventors, inner-joined to ``patents`` if given."""
        return self._distinct_links(self.inventor_mentions, "inventor_id", patents)

    def screened_inventorships(self) -> DataFrame:
        """Return all :meth:`inventorships`, using :meth:`screened` to filter out unknown patents."""
        return self.screened(
            cleaning.filter_identified_links(self.inventor_mentions, "inventor_id")
        ).distinct()

    def holdings(self, patents: DataFrame | None = None) -> DataFrame:
        """Return the distinct links of identified companies, inner-joined to ``patents`` if given."""
        return self._distinct_links(self.company_mentions, "company_id", patents)

    def _distinct_links(
        self, mentions: DataFrame, id_column: str, patents: DataFrame | None
    ) -> DataFrame:
        links = cleaning.filter_identified_links(mentions, id_column)
        return (
            self.known(links)
            if patents is None
            else skew_join(links, patents, "patent_id")
        ).distinct()

    def register_views(self) -> None:
        """Register the tables and ``patent_relationships`` as lazily evaluated temp views in this session."""
        self._register(
            patents=self.patents, inventors=self.inventors, companies=self.companies
        )
        self._register(
            patent_inventor=self.patent_inventor, patent_assignee=self.company_links
        )
        if self.is_legacy:
            self._register(patent_relationships=self.relationships)
        else:
            names = {
                relation.name: relation.name for relation in schema.CURRENT_RELATIONS
            }
            self._register(
                **{
                    rel.name: self.spark.sql(rel.view.format(**names))
                    for rel in schema.CURRENT_RELATIONS
                    if rel.view
                }
            )

    def _register(self, **views: DataFrame) -> None:
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def sql(self, statement: str, parameters: dict | list | None = None) -> DataFrame:
        """Run Spark SQL over the tables, with ``:name`` or ``?`` markers bound to ``parameters``.

        Links are counted up front to handle skewed patents only if the statement mentions ``patent_relationships``.
        """
        self.register_views()
        if RELATIONSHIPS in statement.lower():
            self._register(patent_relationships=self.relationships)
        return self.spark.sql(statement, args=parameters)


class DerivedWarehouse(Warehouse):
    """A warehouse of lazy query plans over a source folder. A source is opened only when a table needs it."""

    def __init__(self, sources: SourceFolder):
        self.spark = sources.spark
        self.sources = sources

    def known(self, mentions: DataFrame) -> DataFrame:
        return cleaning.filter_known_patents(
            mentions, self.sources.read(layouts.PATENTS)
        )

    def screened(self, mentions: DataFrame) -> DataFrame:
        unknown_ids = materialize(
            cleaning.find_unknown_patent_ids(
                mentions, self.sources.read(layouts.PATENTS)
            )
        )
        return skew_join(
            mentions.dropna(subset="patent_id"), unknown_ids, "patent_id", "left_anti"
        )

    @cached_property
    def patent_headers(self) -> DataFrame:
        return cleaning.normalise_dates(self.sources.read(layouts.PATENTS))

    @cached_property
    def patents(self) -> DataFrame:
        return cleaning.attach_abstracts(
            self.patent_headers, self.sources.read(layouts.ABSTRACTS)
        )

    @cached_property
    def located_mentions(self) -> DataFrame:
        """The inventor mentions with their names and the country of their location."""
        locations = self.sources.read_optional(layouts.LOCATIONS)
        return cleaning.attach_mention_countries(
            self.sources.read(layouts.INVENTORS), locations
        )

    @cached_property
    def inventors_with_parts(self) -> DataFrame:
        """The inventors, including the name parts needed to merge later batches."""
        return cleaning.deduplicate_inventors(self.located_mentions)

    @cached_property
    def inventors(self) -> DataFrame:
        return self.inventors_with_parts.drop(*cleaning.INVENTOR_PARTS)

    @cached_property
    def inventor_names(self) -> DataFrame:
        mentions = cleaning.attach_mention_countries(
            self.sources.read(layouts.INVENTORS), None
        )
        return cleaning.deduplicate_inventors(mentions).select("inventor_id", "name")

    @cached_property
    def printed_names(self) -> DataFrame:
        """Each occurrence of a name variant for a company id, with the mention it appears in."""
        names = self.sources.read_optional(layouts.ASSIGNEE_NAMES)
        return cleaning.printed_names(self.sources.read(layouts.ASSIGNEES), names)

    @cached_property
    def company_ids(self) -> DataFrame:
        return self.sources.read(layouts.ASSIGNEES).select("company_id").distinct()

    @cached_property
    def companies(self) -> DataFrame:
        return cleaning.deduplicate_companies(
            self.sources.read(layouts.ASSIGNEES), self.printed_names
        )

    @cached_property
    def inventor_mentions(self) -> DataFrame:
        return cleaning.extract_candidate_links(
            self.sources.read(layouts.INVENTORS), "inventor_id"
        )

    @cached_property
    def company_mentions(self) -> DataFrame:
        return cleaning.extract_candidate_links(
            self.sources.read(layouts.ASSIGNEES), "company_id"
        )


class DerivedLegacyWarehouse(Warehouse):
    """A warehouse of lazy query plans over the legacy layout. Inventor and company ids may have duplicates."""

    is_legacy = True

    def __init__(self, sources: SourceFolder):
        self.spark = sources.spark
        self.sources = sources

    @cached_property
    def patent_headers(self) -> DataFrame:
        return legacy_cleaning.clean_legacy_patents(
            self.sources.read(layouts.LEGACY_PATENTS)
        )

    @cached_property
    def patents(self) -> DataFrame:
        patents = cleaning.attach_abstracts(
            self.patent_headers, self.sources.read(layouts.LEGACY_ABSTRACTS)
        )
        return patents.select("patent_id", "title", "filing_date", "abstract", "year")

    @cached_property
    def inventors(self) -> DataFrame:
        return legacy_cleaning.clean_legacy_inventors(
            self.sources.read(layouts.LEGACY_INVENTORS)
        )

    @cached_property
    def companies(self) -> DataFrame:
        return legacy_cleaning.clean_legacy_companies(
            self.sources.read(layouts.LEGACY_ASSIGNEES)
        )

    @property
    def link_sources(self) -> list[layouts.Source]:
        """The two link files if both exist, otherwise the application lists."""
        link_files = [layouts.LEGACY_INVENTOR_LINKS, layouts.LEGACY_ASSIGNEE_LINKS]
        return (
            link_files
            if all(map(self.sources.has, link_files))
            else [layouts.LEGACY_APPLICATIONS]
        )

    def links_from_files(self, dated: bool = False) -> DataFrame:
        """Build the relationships from the two link files, including the patent's ``year`` if ``dated`` is set."""
        inventors = self.sources.read(layouts.LEGACY_INVENTOR_LINKS)
        companies = self.sources.read(layouts.LEGACY_ASSIGNEE_LINKS)
        return legacy_cleaning.links_from_files(
            inventors, companies, self.patent_headers, dated
        )

    def links_from_lists(self) -> DataFrame:
        """Build the relationships from the application lists."""
        return legacy_cleaning.links_from_lists(
            self.sources.read(layouts.LEGACY_APPLICATIONS), self.patent_headers
        )

    @cached_property
    def relationships(self) -> DataFrame:
        return (
            self.links_from_lists()
            if layouts.LEGACY_APPLICATIONS in self.link_sources
            else self.links_from_files()
        )

    def dated_relationships(self) -> DataFrame:
        """Return the relationships with their ``year`` partition column. Patent ids must be unique."""
        if layouts.LEGACY_APPLICATIONS in self.link_sources:
            return cleaning.with_years(self.relationships, self.patent_headers)
        return self.links_from_files(dated=True)

    @property
    def inventor_mentions(self) -> DataFrame:
        return self.relationships.select("patent_id", "inventor_id")

    @property
    def company_mentions(self) -> DataFrame:
        return self.relationships.select("patent_id", "company_id")


class StoredWarehouse(Warehouse):
    """The tables written by a build of either layout, optionally filtered by ``years`` or by key."""

    def __init__(
        self,
        store: Store,
        years: Column | None = None,
        key_filter: KeyFilter | None = None,
    ):
        self.spark = store.spark
        self.store = store
        self.is_legacy = RELATIONSHIPS in store
        self.leading_id = store.notes.get(LEADING_NOTE)
        self._years = F.lit(True) if years is None else years
        self._probe = key_filter

    def of_years(self, year_filter: Column) -> "StoredWarehouse":
        return StoredWarehouse(self.store, self._years & year_filter, self._probe)

    def of_ids(self, key_filter: KeyFilter) -> "StoredWarehouse":
        """Prune the tables keyed on the filter's column, and their change sets, to the rows that may match."""
        return StoredWarehouse(self.store, self._years, key_filter)

    def rows_among(self, dataset_name: str, key_filter: KeyFilter) -> DataFrame:
        return getattr(self.of_ids(key_filter), dataset_name)

    def _read(self, table: str, key: str) -> DataFrame:
        has_key_filter = self._probe is not None and self._probe.column == key
        return (
            self.store.read(table, self._probe.narrow)
            if has_key_filter
            else self.store.read(table)
        )

    def _by_patent(self, table: str) -> DataFrame:
        return self._read(table, "patent_id").filter(self._years)

    def _links(self, table: str) -> DataFrame:
        return self._by_patent(table).drop("year")

    @cached_property
    def patents(self) -> DataFrame:
        return self._by_patent("patents").drop("revised_at", "update_id")

    @cached_property
    def inventors(self) -> DataFrame:
        return self._read("inventors", "inventor_id").drop(*cleaning.INVENTOR_PARTS)

    @cached_property
    def companies(self) -> DataFrame:
        return self._read("companies", "company_id")

    @cached_property
    def relationships(self) -> DataFrame:
        return self._links(RELATIONSHIPS) if self.is_legacy else super().relationships

    @cached_property
    def inventor_mentions(self) -> DataFrame:
        if self.is_legacy:
            return self.relationships.select("patent_id", "inventor_id")
        return self._links("patent_inventor").withColumnRenamed("rel_id", "inventor_id")

    @cached_property
    def company_mentions(self) -> DataFrame:
        if self.is_legacy:
            return self.relationships.select("patent_id", "company_id")
        return self._links("patent_assignee")

    def register_views(self) -> None:
        """Register the warehouse in the Spark catalog and expose its tables as temp views with unqualified names."""
        database = register_database(self.store)
        self._register(
            **{
                name: self.spark.table(f"{database}.{name}")
                for name in schema.load_relations(self.store)
            }
        )
        if self.is_legacy:
            links = self.spark.table(RELATIONSHIPS).withColumnRenamed(
                "inventor_id", "rel_id"
            )
            self._register(
                patent_inventor=links.drop("company_id"),
                patent_assignee=links.drop("rel_id"),
            )


# The path of a stored warehouse or source folder, or an already open warehouse. A job that runs several queries
# passes an open warehouse, so that all of them read the same version of the tables.
Location = str | Warehouse


def open_warehouse(
    spark: SparkSession, location: Location, legacy: bool = False
) -> Warehouse:
    """Open the warehouse stored at ``location``, or derive one if ``location`` is a source folder.

    ``legacy`` selects the layout of a source folder; the layout of a stored warehouse is detected automatically.
    """
    if isinstance(location, Warehouse):
        return location
    store = Store(spark, location)
    if "patents" in store:
        return StoredWarehouse(store)
    sources = SourceFolder(spark, location)
    return DerivedLegacyWarehouse(sources) if legacy else DerivedWarehouse(sources)


def open_stored(spark: SparkSession, location: Location) -> StoredWarehouse:
    """Open the warehouse stored at ``location``, for jobs that cannot run on a source folder."""
    if isinstance(warehouse := open_warehouse(spark, location), StoredWarehouse):
        return warehouse
    raise StorageError(
        f"{warehouse.sources.folder} holds no stored warehouse; build one first."
    )
