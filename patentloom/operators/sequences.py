"""A distributed ``lag`` for window partitions that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_range_bucket(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``stretch``: a range bucket id that is non-decreasing in ``order_cols``. Buckets are of similar size.

    The bucket boundaries come from sampling, so reference the result only once in a query plan.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        "stretch", F.spark_partition_id()
    )


def with_previous(
    df: DataFrame, key_col: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``value_cols`` from the key's preceding row, or null for its first row.

    Rows need a ``stretch`` column (see :func:`with_range_bucket`) and must be unique on the key and order columns. Most
    find their predecessor within their bucket. Only each bucket's first and last row enter the key's cross-bucket window.
    """
    bucket_window = Window.partitionBy(key_col, "stretch").orderBy(*order_cols)
    boundary_window = Window.partitionBy(key_col, "_inner_stretch").orderBy(*order_cols)
    current = F.struct(*value_cols)
    has_next = F.lead("stretch").over(bucket_window).isNotNull()
    is_interior = F.col("previous").isNotNull() & F.col("_has_next")
    return (
        df.withColumns(
            {"previous": F.lag(current).over(bucket_window), "_has_next": has_next}
        )
        .withColumn("_inner_stretch", F.when(is_interior, F.col("stretch")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
        )
        .drop("_has_next", "_inner_stretch")
    )
