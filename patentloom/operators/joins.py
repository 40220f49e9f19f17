"""Join and union helpers that keep work evenly distributed when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.missing import quoted

MAX_BROADCAST_ROWS = 100_000
_KEY_FLAG = "_key_flag"
_ROWS_PER_SALT = 100_000
_MAX_SALTS = 4096


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides are shuffled for the join itself and nothing downstream
    relies on that partitioning. A plain join to a table that was just grouped by the join key, as every dimension
    table here is, meets neither condition and sends the hot key to a single task. Joining on the key plus a flag
    derived from it meets both. The flag is almost always false, so it adds very little to a compressed shuffle.
    A side that Spark measures as small is still broadcast.

    Inner joins can be split on both sides; left, semi and anti joins only on the ``left`` side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    flag = F.hash(*keys) == 0
    joined = left.withColumn(_KEY_FLAG, flag).join(
        right.withColumn(_KEY_FLAG, flag), [*keys, _KEY_FLAG], how
    )
    return (
        joined.select(*left.columns)
        if how in ("left_semi", "left_anti")
        else joined.drop(_KEY_FLAG)
    )


def scan_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join two inputs that are not already shuffled by the join key, using :func:`skew_join` only if needed.

    If the session splits skewed joins even at the cost of an extra shuffle, as in the recommended settings, a plain
    join is just as safe for these inputs and lets a downstream step on the same key skip its shuffle.
    """
    if (
        left.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin").lower()
        == "true"
    ):
        return left.join(right, on, how)
    return skew_join(left, right, on, how)


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, on: str
) -> DataFrame | None:
    """Return the ``_salts`` count for up to ``MAX_BROADCAST_ROWS`` keys with the largest join output, if any."""
    fanouts = (
        right.groupBy(on).agg(F.count("*").alias("_width")).filter(F.col("_width") > 1)
    )
    target_salts = F.ceil(F.col("count") / _ROWS_PER_SALT * F.col("_width"))
    n_salts = F.least(target_salts, "count", F.lit(_MAX_SALTS)).alias("_salts")
    hot_keys = (
        left.groupBy(on)
        .count()
        .join(fanouts, on)
        .select(on, n_salts)
        .filter(F.col("_salts") > 1)
    )
    top_keys = hot_keys.orderBy(F.desc("_salts"), on).take(MAX_BROADCAST_ROWS)
    return (
        F.broadcast(left.sparkSession.createDataFrame(top_keys, hot_keys.schema))
        if top_keys
        else None
    )


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    like: DataFrame,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner or left join, salting the keys with the most output rows. Keys are counted eagerly.

    AQE sees only a join's inputs, so it misses keys with few rows on each side but a very large product.
    ``like`` and ``right_like`` are cheap-to-count proxies with roughly the key frequencies of ``left`` and ``right``.
    """
    salt_counts = _compute_salt_counts(
        like, right if right_like is None else right_like, on
    )
    if salt_counts is None:
        return skew_join(left, right, on, how)

    # Count duplicate rows and split them into buckets to spread them across salts deterministically.
    n_copies = F.col("_copies")
    bucket = F.col("_share")
    n_buckets = F.least(n_copies, "_salts")
    salted = (
        left.join(salt_counts, on)
        .groupBy(*left.columns, "_salts")
        .agg(F.count("*").alias("_copies"))
        .withColumn("_share", F.explode(F.sequence(F.lit(1), n_buckets)))
        .withColumn("_salt", F.pmod(F.hash(*left.columns) + bucket, "_salts"))
    )
    replicated = right.join(salt_counts, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    expanded = repartition_by_keys(salted, on, "_salt").withColumn(
        "_copy", F.explode(F.sequence(bucket, n_copies, n_buckets))
    )
    unsalted = skew_join(left.join(salt_counts, on, "left_anti"), right, on, how)
    return unsalted.unionByName(
        expanded.join(replicated.drop("_salts").hint("merge"), [on, "_salt"]).select(
            *unsalted.columns
        )
    )


def pad_missing_keys(df: DataFrame, required_keys: DataFrame, on: str) -> DataFrame:
    """Add a row for each of the distinct ``required_keys`` missing from ``df``, with nulls in the other columns.

    An inner join to the padded side is equivalent to an outer join, but can be split when the optional side is skewed.
    """
    missing_keys = required_keys.join(df.select(on).distinct(), on, "left_anti")
    return df.unionByName(missing_keys, allowMissingColumns=True)


def anti_join_clauses(
    left: str, right: str, keys: Sequence[str], condition: str
) -> str:
    """Build SQL that drops ``left`` rows with a null-safe key match in ``right`` that satisfies ``condition``.

    ``condition`` refers to the matching row as ``other``. Spark propagates a key filter across a join only for a plain
    ``=``, so keys containing nulls get a separate join, for which Parquet reads only the pages with nulls.
    """
    columns = [quoted(column) for column in keys]
    null_key_rows = f"(SELECT * FROM {right} WHERE {' OR '.join(f'{column} IS NULL' for column in columns)})"

    def build_clause(relation: str, operator: str) -> str:
        keys_match = " AND ".join(
            f"other.{column} {operator} {left}.{column}" for column in columns
        )
        return f"ANTI JOIN {relation} other ON {keys_match} AND {condition}"

    return f"{build_clause(right, '=')} {build_clause(null_key_rows, '<=>')}"


def broadcast_if_small(df: DataFrame, max_rows: float) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if ``max_rows``, a known upper bound on its row count, is small enough."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str, max_keys: int
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which has at most ``max_keys`` rows. A small key set avoids shuffling ``df``."""
    return df.join(broadcast_if_small(keys_df.select(on), max_keys), on, "left_semi")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, for work that is expensive relative to its input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
