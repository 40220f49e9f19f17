"""A multiclass weighted-voting classifier, trained and applied with aggregations and joins.

Each item has features (the ``clue`` column), such as a name or a name and location. Training records each feature's
most frequent label and how reliably it predicts that label. An unlabelled item then gets the label its features vote
for. The cost is linear in the number of feature rows, however many items share a feature, and votes are integers, so
results never depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join

_VOTES_PER_WEIGHT = 1_000_000
# Pseudocount of observations with another label, so that a rare feature is less reliable than a frequent one.
_SMOOTHING = 0.5


def weighted_feature(
    feature_type: str, weight: int | Column, *parts: Column | str
) -> Column:
    """Return a feature hashed from ``parts`` with the given vote ``weight``, or null if any part is null or empty."""
    has_all_parts = (
        F.least(*(F.coalesce(F.length(part), F.lit(0)) for part in parts), F.lit(1))
        == 1
    )
    return F.when(
        has_all_parts,
        F.struct(
            F.xxhash64(F.lit(feature_type), *parts).alias("clue"),
            F.lit(weight).alias("weight"),
        ),
    )


def explode_features(
    df: DataFrame, id_cols: Sequence[str], features: Column
) -> DataFrame:
    """Explode the ``features`` array into one row per item and non-null feature, keeping the item's ``label``."""
    return df.select(*id_cols, "label", F.inline(features)).dropna(subset="clue")


def train(features: DataFrame) -> DataFrame:
    """Fit a model of ``clue, predicted, reliability`` on the labelled rows from :func:`explode_features`."""
    label_counts = features.dropna(subset="label").groupBy("clue", "label").count()
    return label_counts.groupBy("clue").agg(
        F.min(F.struct(-F.col("count"), "label"))["label"].alias("predicted"),
        (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("reliability"),
    )


def predict(features: DataFrame, model: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return ``predicted`` and ``confidence`` for each unlabelled item that has a feature known to the model.

    The confidence is the winning label's vote share times the reliability of its most reliable feature.
    """
    vote = F.ceil(F.col("weight") * F.pow("reliability", 3) * _VOTES_PER_WEIGHT)
    vote_totals = (
        skew_join(features.filter(F.isnull("label")).distinct(), model, "clue")
        .groupBy(*id_cols, "predicted")
        .agg(F.sum(vote).alias("votes"), F.max("reliability").alias("reliability"))
    )
    winner = F.min(F.struct(-F.col("votes"), "predicted", "reliability"))
    confidence = F.max("votes") / F.sum("votes") * winner["reliability"]
    return vote_totals.groupBy(*id_cols).agg(
        winner["predicted"].alias("predicted"), confidence.alias("confidence")
    )
