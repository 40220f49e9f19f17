"""Top-N, ranking and row numbering operators that never sort a whole table or group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.storage.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
_ROW_INDEX_BITS = 33
_SALTS = 256


def top_n(df: DataFrame, limit: int, order_col: str, tiebreaker: str) -> DataFrame:
    """Return the top ``limit`` rows, ordered by ``order_col`` descending and then ``tiebreaker`` ascending."""
    return df.orderBy(F.desc(order_col), tiebreaker).limit(limit)


def top_n_with_position(
    df: DataFrame, limit: int, order_col: str, tiebreaker: str
) -> DataFrame:
    """Return :func:`top_n` with a 1-based ``position``. The window runs only on the rows left after the limit."""
    return top_n(df, limit, order_col, tiebreaker).withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc(order_col), tiebreaker))
    )


def top_n_per_group(
    df: DataFrame, group_col: str, limit: int, order_col: str, tiebreaker: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ordered as in :func:`top_n`, with a 1-based ``position``.

    Each task emits at most ``limit`` rows per group, however large the group is. Spark does that automatically up to
    ``windowGroupLimitThreshold``; above it, the limit is first applied within salted subgroups.
    """

    def limit_per_group(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(order_col), tiebreaker)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, group_col, F.pmod(F.hash(tiebreaker), _SALTS))
    return limit_per_group(df, group_col)


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a strictly greater ``count_col``.

    Only the histogram of the counts is ranked and broadcast. Counts that sum to n have at most sqrt(2n) + 1
    distinct values, so the histogram stays below 1.5 million rows for a trillion links.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.groupBy(count_col).agg(F.count("*").alias("_rows"))
    ranks = histogram.select(
        count_col,
        (F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) + 1).alias("rank"),
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, "rank")


def number_rows(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add ``position``, a 1-based global row number in the given order, to a DataFrame of any size.

    The rows are sorted globally and materialized once. A row's position is its index within its partition plus the
    sizes of the preceding partitions. The broadcast offset table has one row per partition.
    """
    row_id = F.col("_serial")
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_serial", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_partition", F.shiftright(row_id, _ROW_INDEX_BITS)
    )
    partition_sizes = sorted_df.groupBy("_partition").agg(F.count("*").alias("_size"))
    partition_offset = F.sum("_size").over(Window.orderBy("_partition")) - F.col(
        "_size"
    )
    position = F.col("_before") + row_id.bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1
    offsets = partition_sizes.select("_partition", partition_offset.alias("_before"))
    return sorted_df.join(F.broadcast(offsets), "_partition").select(
        *df.columns, position.alias("position")
    )
