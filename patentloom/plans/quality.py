"""Data quality checks for the sources and clean tables. They report issues and never fail a load."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.missing import is_null_marker, null_if_missing, quoted
from patentloom.functions.names import full_name
from patentloom.operators.joins import skew_join, union_all
from patentloom.placeholders import NO_ABSTRACT, UNKNOWN, UNKNOWN_ID
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Store
from patentloom.warehouse.cleaning import (
    union_links,
    filter_identified_links,
    find_unknown_patent_ids,
)
from patentloom.warehouse.model import (
    DerivedLegacyWarehouse,
    DerivedWarehouse,
    Location,
    StoredWarehouse,
    open_warehouse,
)
from patentloom.warehouse.schema import RELATIONSHIPS, load_relations, is_built

# Report stored link tables under the name of the job that produces them, to match the checks on a source folder.
_LINK_JOBS = {
    "patent_inventor": "inventor_links",
    "patent_assignee": "assignee_links",
    RELATIONSHIPS: "legacy_links",
}


def count_missing_values(table_name: str, rows: DataFrame) -> DataFrame:
    """Count the nulls, empty strings and null markers in each string column in a single pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({quoted(name)} IS NULL) AS null_count"),
            F.expr(f"count_if({quoted(name)} = '') AS empty_count"),
            F.count_if(is_null_marker(name)).alias("mark_count"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.array(*column_stats).alias("figures")).select(
        F.lit(table_name).alias("table_name"), F.inline("figures")
    )


def find_duplicate_keys(table_name: str, rows: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null key values with their total and distinct row counts."""
    distinct_rows = (
        rows.dropna(subset=key).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    return (
        distinct_rows.groupBy(
            F.lit(table_name).alias("table_name"), F.col(key).alias("key_value")
        )
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_ids(
    table_name: str, links: DataFrame, targets: dict[str, DataFrame]
) -> DataFrame:
    """Return foreign key values missing from their targets, each a single id column. Scans the links once."""
    join_keys = ["column_name", "missing_id"]
    used_ids = (
        links.unpivot([], list(targets), *join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("link_rows"))
    )
    known_ids = union_all(
        ids.select(F.lit(column), "*").toDF(*join_keys)
        for column, ids in targets.items()
    )
    return used_ids.join(known_ids.distinct(), join_keys, "left_anti").select(
        F.lit(table_name).alias("link_table"), "*"
    )


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each raw column, count the nulls and the additional values that cleaning will treat as null."""
    sources = SourceFolder(spark, source_dir)
    available = [
        layouts.PATENTS,
        layouts.ABSTRACTS,
        layouts.INVENTORS,
        layouts.ASSIGNEES,
    ]
    available += filter(sources.has, [layouts.LOCATIONS, layouts.ASSIGNEE_NAMES])
    return union_all(
        count_missing_values(source.table, sources.read_all_columns(source))
        for source in available
    )


def _find_stored_duplicates(store: Store) -> DataFrame:
    warehouse = StoredWarehouse(store)
    prefix = "legacy_clean_" if warehouse.is_legacy else "clean_"
    keys = {
        name: table.primary_key
        for name, table in load_relations(store).items()
        if table.primary_key
    }
    return union_all(
        find_duplicate_keys(prefix + name, getattr(warehouse, name), key)
        for name, key in keys.items()
    )


def key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return every primary key value that occurs more than once in a clean table.

    A stored warehouse is checked in its current state against its stored keys; a source folder in both layouts.
    """
    if is_built(store := Store(spark, location)):
        return _find_stored_duplicates(store)
    sources = SourceFolder(spark, location)
    current = DerivedWarehouse(sources)
    legacy = DerivedLegacyWarehouse(sources)
    return union_all(
        [
            find_duplicate_keys("clean_patents", current.patent_headers, "patent_id"),
            find_duplicate_keys(
                "clean_inventors", current.inventor_names, "inventor_id"
            ),
            find_duplicate_keys("clean_companies", current.companies, "company_id"),
            find_duplicate_keys(
                "legacy_clean_inventors", legacy.inventors, "inventor_id"
            ),
            find_duplicate_keys(
                "legacy_clean_companies", legacy.companies, "company_id"
            ),
        ]
    )


def _find_stored_orphans(store: Store) -> DataFrame:
    relations = load_relations(store)
    ids = {
        name: store.read(name).select(table.primary_key)
        for name, table in relations.items()
        if table.primary_key
    }
    return union_all(
        find_orphan_ids(
            _LINK_JOBS[name],
            store.read(name),
            {key: ids[ref] for key, ref in table.foreign_keys.items()},
        )
        for name, table in relations.items()
        if table.foreign_keys
    )


def orphan_links(spark: SparkSession, location: str) -> DataFrame:
    """Return every orphaned foreign key value in the link tables, with the number of links that reference it.

    A stored warehouse is checked including rows added by streams and merges; a source folder in both layouts.
    """
    if is_built(store := Store(spark, location)):
        return _find_stored_orphans(store)
    sources = SourceFolder(spark, location)
    current = DerivedWarehouse(sources)
    legacy = DerivedLegacyWarehouse(sources)
    patent_ids = current.patent_headers.select("patent_id")
    inventor_targets = {
        "patent_id": patent_ids,
        "rel_id": current.inventor_names.select("inventor_id"),
    }
    company_targets = {"patent_id": patent_ids, "company_id": current.company_ids}
    legacy_targets = {
        "patent_id": patent_ids,
        "inventor_id": legacy.inventors.select("inventor_id"),
        "company_id": legacy.companies.select("company_id"),
    }
    return union_all(
        [
            find_orphan_ids(
                "inventor_links", current.patent_inventor, inventor_targets
            ),
            find_orphan_ids("assignee_links", current.company_links, company_targets),
            find_orphan_ids(
                "legacy_links_from_files", legacy.links_from_files(), legacy_targets
            ),
        ]
    )


def _raw_links(
    sources: SourceFolder, side: str, source: layouts.Source, id_field: str
) -> DataFrame:
    """Return ``side, patent_id, linked_id`` and ``raw_row``, a map of all unmodified source columns."""
    raw_df = sources.read_all_columns(source)
    fields = {field.name: field for field in source.fields}
    patent_id, linked_id = (
        null_if_missing(fields[name].pick(raw_df.columns))
        for name in ("patent_id", id_field)
    )
    raw_row = F.create_map(
        *(
            expr
            for name in raw_df.columns
            for expr in (F.lit(name), F.col(quoted(name)))
        )
    )
    links = raw_df.select(F.lit(side), patent_id, linked_id, raw_row).toDF(
        "side", "patent_id", "linked_id", "raw_row"
    )
    return links.fillna(UNKNOWN_ID, "linked_id")


def link_load_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile link row counts per side and write the full rejected rows to the ``quarantine`` table.

    Raw, dropped and kept rows are counted independently, so matching totals confirm that no rows were lost.
    """
    warehouse = DerivedWarehouse(SourceFolder(spark, source_dir))
    candidate_links = union_links(
        warehouse.inventor_mentions, warehouse.company_mentions
    )
    patent_ids = warehouse.patent_headers.select("patent_id")
    reason = F.when(F.isnull("patent_id"), "no_patent_id").otherwise("unknown_patent")
    sides = (
        ("inventor", layouts.INVENTORS, "inventor_id"),
        ("assignee", layouts.ASSIGNEES, "company_id"),
    )
    raw_links = union_all(_raw_links(warehouse.sources, *side) for side in sides)
    # Find unknown patents from the ids alone. If there are few, the full rows are filtered without a shuffle.
    unknown_patents = Snapshot(find_unknown_patent_ids(candidate_links, patent_ids))
    orphans = skew_join(raw_links, unknown_patents.rows, "patent_id", "left_semi")
    rejected = raw_links.filter(F.isnull("patent_id")).unionByName(orphans)
    output = Store(spark, output_dir)
    with output.revise() as revision:
        revision.replace("quarantine", rejected.withColumn("reason", reason))
    unknown_patents.release()

    raw_counts = union_all(
        df.agg(F.lit(side).alias("side"), F.count("*").alias("raw_rows"))
        for side, df in (
            ("inventor", warehouse.inventor_mentions),
            ("assignee", warehouse.company_mentions),
        )
    )
    reason_counts = (
        F.count_if(F.col("reason") == name).alias(name)
        for name in ("no_patent_id", "unknown_patent")
    )
    dropped_counts = output.read("quarantine").groupBy("side").agg(*reason_counts)
    row_count = F.col("count")
    metrics = {
        "kept_rows": row_count,
        "unknown_id_rows": F.when(F.col("linked_id") == UNKNOWN_ID, row_count),
        "repeated_rows": row_count - 1,
    }
    # Use an inner join: Spark would push a semi join below the aggregation and shuffle the linked ids for it too.
    link_counts = (
        candidate_links.groupBy(*candidate_links.columns)
        .count()
        .withColumns(metrics)
        .select("side", "patent_id", *metrics)
    )
    matched = skew_join(link_counts, patent_ids.distinct(), "patent_id")
    kept_counts = matched.groupBy("side").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return (
        raw_counts.join(dropped_counts, "side", "left")
        .join(kept_counts, "side", "left")
        .fillna(0)
    )


def coverage_by_year(spark: SparkSession, location: Location) -> DataFrame:
    """Count the patents per year that have each of a title, an abstract, an inventor, a country and a company."""
    warehouse = open_warehouse(spark, location)
    inventor_links = filter_identified_links(warehouse.inventor_mentions, "inventor_id")
    with_inventor = (
        skew_join(inventor_links, warehouse.inventor_countries, "inventor_id", "left")
        .groupBy("patent_id")
        .agg(F.bool_or(F.col("country").isNotNull()).alias("located"))
    )
    with_company = (
        filter_identified_links(warehouse.company_mentions, "company_id")
        .select("patent_id")
        .distinct()
    )
    has_title = F.col("title").isNotNull()
    has_abstract = F.col("abstract") != NO_ABSTRACT
    text_flags = warehouse.patents.select(
        "patent_id", "year", has_title.alias("titled"), has_abstract.alias("summed_up")
    )
    return (
        text_flags.join(with_inventor, "patent_id", "left")
        .join(with_company.withColumn("owned", F.lit(True)), "patent_id", "left")
        .groupBy("year")
        .agg(
            F.count("*").alias("patents"),
            F.count_if("titled").alias("with_title"),
            F.count_if("summed_up").alias("with_abstract"),
            F.count("located").alias("with_inventor"),
            F.count_if("located").alias("with_country"),
            F.count("owned").alias("with_company"),
        )
    )


def inventor_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inventor ids with conflicting names or countries, along with the values chosen during cleaning."""
    mentions = DerivedWarehouse(
        SourceFolder(spark, source_dir)
    ).located_mentions.dropna(subset="inventor_id")
    variants = mentions.unpivot(
        "inventor_id", ["name_first", "name_last", "stated_country"], "part", "value"
    )
    first_name, last_name, country = (
        F.when(F.col("part") == field, F.col("value"))
        for field in ("name_first", "name_last", "stated_country")
    )
    return (
        variants.dropna(subset="value")
        .distinct()
        .groupBy("inventor_id")
        .agg(
            F.count(first_name).alias("first_names"),
            F.count(last_name).alias("last_names"),
            F.sort_array(F.collect_list(country)).alias("countries"),
            full_name(F.max(first_name), F.max(last_name)).alias("chosen_name"),
            F.coalesce(F.max(country), F.lit(UNKNOWN)).alias("chosen_country"),
        )
        .filter(F.greatest("first_names", "last_names", F.size("countries")) > 1)
    )


def inventor_homonyms(spark: SparkSession, location: Location) -> DataFrame:
    """Return names shared by multiple inventor ids, and how much ranking by name inflates their patent counts."""
    warehouse = open_warehouse(spark, location)
    names = warehouse.inventor_names.withColumnRenamed("name", "inventor_name")
    shared_names = names.groupBy("inventor_name").count().filter(F.col("count") > 1)
    homonyms = skew_join(names, shared_names, "inventor_name", "left_semi")
    # Few ids share a name, so this join filters out most links early.
    links = warehouse.known(
        skew_join(
            filter_identified_links(warehouse.inventor_mentions, "inventor_id"),
            homonyms,
            "inventor_id",
        )
    )
    grouped = links.groupingSets(
        [["inventor_name", "inventor_id"], ["inventor_name"]],
        "inventor_name",
        "inventor_id",
    )
    patent_count = F.col("patents")
    return (
        grouped.agg(F.count_distinct("patent_id").alias("patents"))
        .groupBy("inventor_name")
        .agg(
            F.count("inventor_id").alias("id_count"),
            F.max(patent_count).alias("merged_patents"),
            F.max(F.when(F.col("inventor_id").isNotNull(), patent_count)).alias(
                "largest_single"
            ),
        )
        .filter(F.col("id_count") > 1)
    )


def assignee_id_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify company id mappings between consecutive releases as same, renamed, merged, split or mixed."""
    assignees, releases = SourceFolder(spark, source_dir).read_releases()
    mappings = spark.sql(
        "SELECT '' AS old_release, '' AS new_release, '' AS old_id, '' AS new_id LIMIT 0"
    )
    for old, new in pairwise(releases):
        labels = (
            F.lit(name.removeprefix(layouts.RELEASE_PREFIX)) for name in (old, new)
        )
        mappings = mappings.union(assignees.select(*labels, quoted(old), quoted(new)))
    id_pairs = (
        mappings.dropna()
        .groupBy(*mappings.columns)
        .agg(F.count("*").alias("row_count"))
    )

    def flag_shared_ids(rows: DataFrame, id_column: str, flag: str) -> DataFrame:
        join_keys = ["old_release", id_column]
        shared_ids = (
            id_pairs.groupBy(*join_keys)
            .agg((F.count("row_count") > 1).alias(flag))
            .filter(flag)
        )
        return skew_join(rows, shared_ids, join_keys, "left")

    is_split = F.col("splitting")
    is_merged = F.col("merging")
    change_type = (
        F.when(is_split & is_merged, "mixed")
        .when(is_split, "split")
        .when(is_merged, "merged")
        .when(F.col("old_id") == F.col("new_id"), "same")
        .otherwise("renamed")
    )
    flagged = flag_shared_ids(
        flag_shared_ids(id_pairs, "old_id", "splitting"), "new_id", "merging"
    )
    return flagged.select(*id_pairs.columns, change_type.alias("kind"))


def legacy_migration_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return patents whose assignees differ between the legacy and current layouts, to resolve before migrating."""
    sources = SourceFolder(spark, source_dir)
    warehouse = DerivedWarehouse(sources)
    current = warehouse.company_mentions.withColumn("is_current", F.lit(True))
    legacy = sources.read(layouts.LEGACY_ASSIGNEE_LINKS).withColumn(
        "is_current", F.lit(False)
    )
    tagged_links = filter_identified_links(current.unionByName(legacy), "company_id")
    assignees = tagged_links.groupBy("patent_id", "company_id").agg(
        F.bool_or("is_current").alias("in_current"),
        F.bool_or(~F.col("is_current")).alias("in_legacy"),
    )
    in_current = F.col("in_current")
    in_legacy = F.col("in_legacy")
    company_id = F.col("company_id")
    comparison = assignees.groupBy("patent_id").agg(
        F.sort_array(F.collect_list(F.when(~in_legacy, company_id))).alias(
            "only_current"
        ),
        F.sort_array(F.collect_list(F.when(~in_current, company_id))).alias(
            "only_legacy"
        ),
        F.count_if(in_current & in_legacy).alias("shared_count"),
    )
    mismatches = comparison.filter(F.size("only_current") + F.size("only_legacy") > 0)
    return mismatches.join(warehouse.patent_headers, "patent_id", "left_semi")
