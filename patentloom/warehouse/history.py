"""Patent history as a type 2 slowly changing dimension (SCD), for reproducible point-in-time reports.

Two tables are stored. ``patent_states`` keeps every revision of a patent, because a no-op revision can become a
version when a late-arriving update is ordered just before it. ``patent_history`` holds the versions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.sequences import with_previous, with_range_bucket
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot, materialize
from patentloom.storage.store import Store
from patentloom.warehouse.build import Table, require_unique_patents, write_tables
from patentloom.warehouse.cleaning import normalise_dates
from patentloom.warehouse.merges import REVISION_COLUMNS, with_revision_columns

STATES = "patent_states"
HISTORY = "patent_history"
_KEY = ["patent_id", "version"]
_TRACKED_COLUMNS = ["title", "filing_date"]
_ORDER_COLUMNS = list(REVISION_COLUMNS)


def _prepare_revisions(records: DataFrame) -> DataFrame:
    return with_revision_columns(
        normalise_dates(records.dropna(subset="patent_id"))
    ).select("patent_id", *_TRACKED_COLUMNS, *_ORDER_COLUMNS)


def _build_versions(states: DataFrame) -> DataFrame:
    """Build each patent's versions from all its states. Range buckets spread a skewed patent across tasks."""
    lagged = with_previous(
        with_range_bucket(states, ["patent_id", *_ORDER_COLUMNS]),
        "patent_id",
        _ORDER_COLUMNS,
        _TRACKED_COLUMNS,
    )
    changes = materialize(
        lagged.filter(~F.struct(*_TRACKED_COLUMNS).eqNullSafe(F.col("previous"))).drop(
            "previous"
        )
    )

    sort_key = F.struct(*_ORDER_COLUMNS)
    bucket_keys = ["patent_id", "stretch"]
    patent_window = Window.partitionBy("patent_id").orderBy("stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*_ORDER_COLUMNS)
    bucket_stats = changes.groupBy(*bucket_keys).agg(
        F.count("*").alias("own"), F.min(sort_key).alias("start")
    )
    bucket_offsets = bucket_stats.select(
        *bucket_keys,
        (F.sum("own").over(patent_window) - F.col("own")).alias("before"),
        F.lead("start").over(patent_window).alias("next"),
    )
    next_change = F.coalesce(F.lead(sort_key).over(bucket_window), "next")
    return changes.join(bucket_offsets, bucket_keys).select(
        "patent_id",
        (F.col("before") + F.row_number().over(bucket_window))
        .cast("int")
        .alias("version"),
        *_TRACKED_COLUMNS,
        "update_id",
        F.col("revised_at").alias("valid_from"),
        next_change["revised_at"].alias("valid_to"),
        next_change.isNull().alias("is_current"),
    )


def initialise_history(store: Store, patents: DataFrame) -> None:
    """Store each original record as its patent's first version, with a null (unbounded) ``valid_from``."""
    require_unique_patents(patents)
    states = _prepare_revisions(patents)
    validity_exprs = [
        "revised_at AS valid_from",
        "revised_at AS valid_to",
        "true AS is_current",
    ]
    first_versions = states.selectExpr(
        "patent_id", "1 AS version", *_TRACKED_COLUMNS, "update_id", *validity_exprs
    )
    write_tables(store, [Table(STATES, states), Table(HISTORY, first_versions, _KEY)])


def merge_history(store: Store, updates: DataFrame) -> None:
    """Merge new updates in event-time order, rebuilding the versions of only the affected patents.

    Adding a state never reduces a patent's version count, so the upsert overwrites all of its existing rows.
    """
    stored_states = store.read(STATES)
    new_updates = (
        _prepare_revisions(updates)
        .distinct()
        .join(stored_states.select("update_id").dropna(), "update_id", "left_anti")
    )
    new_states = Snapshot(
        new_updates.select(*stored_states.columns), count=F.count("*")
    )
    if new_states.figures["count"]:
        affected_states = skew_join(
            stored_states,
            new_states.rows.select("patent_id").distinct(),
            "patent_id",
            "left_semi",
        )
        with store.revise() as revision:
            revision.append(STATES, new_states.rows)
            revision.upsert(
                HISTORY,
                _build_versions(affected_states.unionByName(new_states.rows)),
                _KEY,
            )


def patent_revision_history(
    spark: SparkSession, source_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Merge the update feed into the stored history of titles and dates, and return every version of every patent.

    If ``history_dir`` has no history yet, it is initialised from the patents in ``source_dir``. Updates may arrive in
    multiple batches, out of order and more than once.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, history_dir)
    if HISTORY not in store:
        initialise_history(store, sources.read(layouts.PATENTS))
    merge_history(store, sources.read(layouts.PATENT_UPDATES))
    return store.read(HISTORY)


def patents_as_of(spark: SparkSession, history_dir: str, moment: str) -> DataFrame:
    """Return the stored version of each patent that was valid at a timestamp, such as '2026-02-01 12:00'."""
    as_of = F.lit(moment).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    return (
        Store(spark, history_dir)
        .read(HISTORY)
        .filter(has_started & (F.col("is_current") | (F.col("valid_to") > as_of)))
    )
