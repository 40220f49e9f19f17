"""Exact id sets stored as bitmaps, which can be unioned and counted without expanding them back into members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join

# An id's last six digits determine its bit position, so no lookup table is needed. Any other id gets its own word.
_NUMERIC_SUFFIX_SQL = r"if(member RLIKE '[0-9]{6}\\z', int(right(member, 6)), NULL)"


def build_bitmaps(members: DataFrame) -> DataFrame:
    """Build ``set, stem, word, bits`` from pairs of ``set`` and non-null ``member``. Duplicates are allowed.

    Ids that differ only in their last digits share a 64-bit word. Empty words are not stored, so a sparse set costs
    no more than a list of its members. Spark's built-in bitmaps take 4 KB even for one member.
    """
    with_suffix = members.withColumn(
        "member", F.col("member").cast("string")
    ).selectExpr("*", f"{_NUMERIC_SUFFIX_SQL} AS number")
    member_bits = with_suffix.selectExpr(
        "set",
        "nvl2(number, left(member, length(member) - 6), member) AS stem",
        "nvl(shiftright(number, 6), -1) AS word",
        "shiftleft(1L, nvl(number, 0) & 63) AS bits",
    )
    return member_bits.groupBy("set", "stem", "word").agg(
        F.bit_or("bits").alias("bits")
    )


def union_sizes(key_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``size`` of the union of each ``key``'s sets. Keys whose sets are all empty are omitted.

    ``key_sets`` holds pairs of ``key`` and ``set``. Each input is read once, and large sets stay partitioned by word.
    """
    key_bitmaps = skew_join(build_bitmaps(members), key_sets, "set")
    merged = key_bitmaps.groupBy("key", "stem", "word").agg(
        F.bit_or("bits").alias("bits")
    )
    return merged.groupBy("key").agg(F.sum(F.bit_count("bits")).alias("size"))
