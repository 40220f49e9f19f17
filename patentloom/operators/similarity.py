"""Similarity self-join for texts within edit distance 2, without comparing texts that merely share a substring.

Two such texts become equal once a small window around each edit is deleted from both. Each text's variants after two
deletions therefore serve as blocking keys, and only texts that share a key are compared. A variant is nearly the whole
text, so common suffixes such as a legal form do not put unrelated texts in the same block. No pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join, repartition_by_keys
from patentloom.operators.pairs import pairs_within_groups
from patentloom.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Texts up to this length use single-character deletions. Longer ones use wider windows, which caps their key count.
MAX_SHORT_TEXT_LENGTH = 48


def _window_width(length: Column, max_short_length: int) -> Column:
    return F.when(length <= max_short_length, 1).otherwise(
        F.ceil(2 * length / max_short_length).cast("int")
    )


def _expand_deletion_variants(df: DataFrame) -> DataFrame:
    """Generate every variant of ``rest`` with one more deletion, at each multiple of ``width`` from ``start`` on.

    Deletions span ``width`` characters for the text with an extra character, and ``width - 1`` for its match. An empty
    deletion gives the same variant at every position, so it is emitted once.
    """
    start = F.col("start")
    width = F.col("width")
    remainder = F.col("rest")
    with_offsets = df.withColumn(
        "at", F.explode(F.sequence(start, F.length(remainder), width))
    )
    deletions = with_offsets.withColumn("size", F.explode(F.array(width, width - 1)))
    variant = F.overlay(remainder, F.lit(""), F.col("at") + 1, F.col("size"))
    return deletions.filter("size > 0 OR at = start").select(
        "id", width, F.col("at").alias("start"), variant.alias("rest")
    )


def find_similar_texts(
    texts: DataFrame, max_short_length: int = MAX_SHORT_TEXT_LENGTH
) -> DataFrame:
    """Return ``text_a, text_b, distance`` once per pair at edit distance 1 or 2. ``text`` values must be distinct."""
    indexed_texts = materialize(
        texts.select("text", F.monotonically_increasing_id().alias("id"))
    )
    length = F.length("text")
    # Matching texts must use the same window width, and a match may be just short enough for the next narrower one.
    widths = F.array_distinct(
        F.array(
            *(
                _window_width(length - delta, max_short_length)
                for delta in (0, MAX_EDIT_DISTANCE)
            )
        )
    )
    originals = repartition_by_keys(indexed_texts, "id").withColumns(
        {"width": F.explode(widths), "start": F.lit(0), "rest": F.col("text")}
    )
    blocking_keys = _expand_deletion_variants(
        _expand_deletion_variants(originals)
    ).select(F.xxhash64("width", "rest").alias("key"), "id")

    # There are hundreds of keys per text. Spark does not know that, and might broadcast them without the merge hint.
    shared_keys = (
        blocking_keys.groupBy("key")
        .agg((F.min("id") != F.max("id")).alias("shared"))
        .filter("shared")
        .select("key")
    )
    blocks = materialize(
        skew_join(
            blocking_keys, shared_keys.hint("merge"), "key", "left_semi"
        ).distinct()
    )
    pairs = pairs_within_groups(blocks, "key", "id").select("id_a", "id_b").distinct()
    pairs = skew_join(pairs, indexed_texts.toDF("text_a", "id_a"), "id_a")
    pairs = skew_join(pairs, indexed_texts.toDF("text_b", "id_b"), "id_b")
    distances = pairs.select(
        "text_a",
        "text_b",
        F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances.filter(F.col("distance") > 0)
