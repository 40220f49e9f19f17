"""Predicting the ids and countries that the dumps leave out.

Each job also hides some known answers from itself, chosen by the last character of an id, and predicts those too.
Those rows are marked ``held_out``, and :func:`prediction_accuracy` tells from them how far the others can be trusted.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.names import reduced_name
from patentloom.operators.joins import fanout_join, skew_join, union_all
from patentloom.operators.network import LARGEST_TEAM
from patentloom.operators.voting import (
    weighted_feature,
    explode_features,
    predict,
    train,
)
from patentloom.placeholders import UNKNOWN
from patentloom.session import run_concurrently
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot, materialize
from patentloom.warehouse.cleaning import MENTION_KEY, filter_identified_links
from patentloom.warehouse.model import Location, Warehouse, open_warehouse

_INVENTOR_MENTION_KEY = ["patent_id", "inventor_sequence"]
_SEQUENCED_INVENTORS = layouts.INVENTORS.with_fields(layouts.Field("inventor_sequence"))
_HOLDOUT_PATENT_SUFFIXES = "05"
_HOLDOUT_INVENTOR_SUFFIXES = "012"
_TEAM_WEIGHT = 12


def _has_id_suffix(id_column: str, endings: str) -> Column:
    return F.substring(id_column, -1, 1).isin(*endings)


def _mark_holdout(items: DataFrame, id_column: str, endings: str) -> DataFrame:
    """Mark labelled items as ``held_out`` by the end of their id, and remove their ``label``."""
    chosen = F.col("label").isNotNull() & _has_id_suffix(id_column, endings)
    return items.withColumn("held_out", chosen).withColumn(
        "label", F.when(~F.col("held_out"), F.col("label"))
    )


def _with_labels(rows: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """The rows of all mentions with their mention's ``label``. Only mentions of several rows have to be grouped."""
    rows = rows.dropna(subset=key)
    repeated = materialize(rows.groupBy(*key).count().filter("count > 1").select(*key))
    ids = skew_join(rows.select(*key, id_column), repeated, key, "left_semi").distinct()
    disputed = (
        ids.groupBy(*key)
        .agg(F.min(id_column).alias("label"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    labelled = skew_join(rows, materialize(disputed.drop("ids")), key, "left")
    return labelled.withColumn("label", F.coalesce("label", id_column)).drop(id_column)


def _get_mention_labels(
    rows: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    return rows.dropna(subset=key).groupBy(*key).agg(F.min(id_column).alias("label"))


def _read_assignee_labels(sources: SourceFolder) -> DataFrame:
    return _get_mention_labels(
        sources.read(layouts.ASSIGNEES), MENTION_KEY, "company_id"
    )


def _read_inventor_labels(sources: SourceFolder) -> DataFrame:
    return _get_mention_labels(
        sources.read(_SEQUENCED_INVENTORS), _INVENTOR_MENTION_KEY, "inventor_id"
    )


def _get_country_labels(warehouse: Warehouse) -> DataFrame:
    label = F.nullif("country", F.lit(UNKNOWN)).alias("label")
    return warehouse.inventors.dropna(subset="inventor_id").select(
        "inventor_id", "name", label
    )


def _encode_labels(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with a number as ``label``, which is cheap to send along with every clue, and each ``id, label``.

    The numbers keep the order of the ids, so ties are decided as between those.
    """
    ids = rows.selectExpr("label AS id").dropna().distinct().orderBy("id")
    ids = materialize(ids.withColumn("label", F.monotonically_increasing_id()))
    known = skew_join(rows.withColumnRenamed("label", "id"), ids, "id").drop("id")
    return (
        materialize(
            known.unionByName(
                rows.filter(F.isnull("label")).drop("label"), allowMissingColumns=True
            )
        ),
        ids,
    )


def _resolve(
    rows: DataFrame,
    ids: DataFrame,
    key: Sequence[str],
    clues: list[Column],
    *more: Callable
) -> DataFrame:
    """Predict the id of every mention without a label from the clues of all its rows, and any that ``more`` list."""
    shown = union_all(
        [
            explode_features(rows, key, F.array(*clues)),
            *(lister(rows) for lister in more),
        ]
    )
    predictions = skew_join(
        predict(shown, train(shown), key),
        ids.toDF("predicted_id", "predicted"),
        "predicted",
    )
    return (
        rows.filter(F.isnull("label"))
        .select(*key, "held_out")
        .distinct()
        .join(predictions.select(*key, "predicted_id", "confidence"), list(key), "left")
        .fillna(0.0, "confidence")
    )


def _split_prefix_suffix(text: str) -> tuple[Column, Column]:
    """The start and the end of a word, of which one survives a single typing error."""
    return F.substring(text, 1, 4), F.substring(text, -4, 4)


def resolve_unknown_assignees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely company of each assignee mention without an id, going by its printed name."""
    sources = SourceFolder(spark, source_dir)
    mentions = _mark_holdout(
        _read_assignee_labels(sources), "patent_id", _HOLDOUT_PATENT_SUFFIXES
    )
    name = F.trim("name")
    first_word = F.substring_index(name, " ", 1)
    printed = Snapshot(
        skew_join(sources.read(layouts.ASSIGNEE_NAMES).dropna(), mentions, MENTION_KEY)
    )
    rows, ids = _encode_labels(printed.rows)
    printed.release()
    rows = rows.withColumns(
        {
            "whole": reduced_name(name),
            "first_word": reduced_name(first_word),
            "two_words": reduced_name(F.substring_index(name, " ", 2)),
            "other_words": reduced_name(F.substr(name, F.length(first_word) + 1)),
        }
    )
    start, end = _split_prefix_suffix("first_word")
    clues = [
        weighted_feature("spelling", 4, "name"),
        weighted_feature("name", 8, "whole"),
        weighted_feature("two words", 8, "two_words"),
        weighted_feature("first word", 6, "first_word"),
        weighted_feature("start and other words", 2, start, "other_words"),
        weighted_feature("end and other words", 2, end, "other_words"),
    ]
    return _resolve(rows, ids, MENTION_KEY, clues)


def _with_coinventors(namesakes: DataFrame, rows: DataFrame) -> DataFrame:
    """Each namesake with every last name on its patent as ``colleague``, and with their number as ``team``.

    The names of an ordinary patent travel as one list. Those of a crowded one stay rows, spread over the tasks.
    """
    crowded = materialize(
        rows.groupBy("patent_id")
        .count()
        .filter(F.col("count") > LARGEST_TEAM)
        .select("patent_id")
    )
    names = rows.select("patent_id", F.col("last").alias("colleague"))
    listed = F.array_distinct(F.collect_list(F.struct("colleague"))["colleague"]).alias(
        "names"
    )
    lists = (
        skew_join(names, crowded, "patent_id", "left_anti")
        .groupBy("patent_id")
        .agg(listed)
    )
    in_teams = skew_join(namesakes, crowded, "patent_id", "left_anti").join(
        lists, "patent_id"
    )
    in_teams = (
        in_teams.withColumn("team", F.size("names"))
        .withColumn("colleague", F.explode("names"))
        .drop("names")
    )

    colleagues = skew_join(names, crowded, "patent_id", "left_semi").distinct()
    crowds = skew_join(
        colleagues,
        colleagues.groupBy("patent_id").agg(F.count("*").alias("team")),
        "patent_id",
    )
    in_crowds = skew_join(namesakes, crowded, "patent_id", "left_semi")
    return in_teams.unionByName(
        fanout_join(in_crowds, crowds, "patent_id", "inner", in_crowds, colleagues)
    )


def _colleague_clues(rows: DataFrame) -> DataFrame:
    """A clue for each other last name on the patent. Only names that are both in question and ambiguous need them."""
    names = rows.groupBy("initial", "last").agg(
        F.min("label") != F.max("label"), F.bool_or(F.isnull("label"))
    )
    doubtful = names.toDF("initial", "last", "ambiguous", "asked").filter(
        "ambiguous AND asked"
    )
    needed = [*_INVENTOR_MENTION_KEY, "label", "initial", "last"]
    namesakes = materialize(
        skew_join(rows, materialize(doubtful), ["initial", "last"], "left_semi").select(
            *needed
        )
    )
    met = _with_coinventors(namesakes, rows).filter("colleague != last")
    # A team has about the same say whatever its size.
    weight = F.ceil(F.try_divide(F.lit(_TEAM_WEIGHT), F.col("team") - 1)).cast("int")
    shown = weighted_feature(
        "name and colleague", weight, "initial", "last", "colleague"
    )
    return explode_features(met, _INVENTOR_MENTION_KEY, F.array(shown))


def resolve_unknown_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely known inventor behind each mention without an id, going by name, place and co-inventors."""
    sources = SourceFolder(spark, source_dir)
    key = _INVENTOR_MENTION_KEY
    first = reduced_name(F.col("name_first"))
    last = reduced_name(F.col("name_last"))
    labelled = _with_labels(sources.read(_SEQUENCED_INVENTORS), key, "inventor_id")
    # Clues are hashes, so the hash of a place serves them as well as its long id.
    place = F.when(F.isnotnull("location_id"), F.xxhash64("location_id")).alias(
        "location_id"
    )
    named = labelled.select(
        *key, "label", place, first.alias("first"), last.alias("last")
    )
    rows, ids = _encode_labels(
        _mark_holdout(named, "patent_id", _HOLDOUT_PATENT_SUFFIXES)
    )
    clues = [
        weighted_feature("name and place", 16, "first", "last", "location_id"),
        weighted_feature("name", 8, "first", "last"),
        weighted_feature("last name and place", 6, "last", "location_id"),
        weighted_feature("first name and place", 5, "first", "location_id"),
        weighted_feature("initial and last name", 1, "initial", "last"),
    ]
    return _resolve(
        rows.withColumn("initial", F.substring("first", 1, 1)),
        ids,
        key,
        clues,
        _colleague_clues,
    )


def impute_inventor_country(spark: SparkSession, location: Location) -> DataFrame:
    """The likely country of each inventor who has none, going by co-inventors, companies and name.

    An inventor without any known clue gets the commonest country, with confidence 0.
    """
    warehouse = open_warehouse(spark, location)
    # The many rows of clues name their inventor by a number, and a company by the hash of its id.
    key = ["number"]
    inventors = _mark_holdout(
        _get_country_labels(warehouse), "inventor_id", _HOLDOUT_INVENTOR_SUFFIXES
    )
    inventors = materialize(
        inventors.withColumn("number", F.monotonically_increasing_id())
    )
    mentions = filter_identified_links(warehouse.inventor_mentions, "inventor_id")
    numbered = skew_join(
        mentions, inventors.select("inventor_id", *key, "label"), "inventor_id"
    ).drop("inventor_id")
    links = Snapshot(numbered.distinct())

    # A patent as a clue lets its labelled inventors vote for the others, without pairing them up.
    patents = materialize(warehouse.screened(links.rows))
    links.release()
    owners = filter_identified_links(
        warehouse.company_mentions, "company_id"
    ).withColumn("company_id", F.xxhash64("company_id"))
    employed = fanout_join(
        patents, owners.distinct(), "patent_id", "inner", patents, owners
    )
    employers = employed.select(*key, "label", "company_id").distinct()
    first, last = (
        reduced_name(F.substring_index("name", " ", side)) for side in (1, -1)
    )
    ending = F.substring(last, -3, 3)
    name_clues = F.array(
        weighted_feature("first name", 1, first),
        weighted_feature("last name", 2, last),
        weighted_feature("ending", 4, ending),
    )
    shown = union_all(
        [
            explode_features(
                patents, key, F.array(weighted_feature("patent", 6, "patent_id"))
            ),
            explode_features(
                employers, key, F.array(weighted_feature("company", 6, "company_id"))
            ),
            explode_features(inventors, key, name_clues),
        ]
    )
    by_country = inventors.dropna(subset="label").groupBy("label").count()
    commonest = by_country.agg(
        F.min(F.struct(-F.col("count"), "label"))["label"]
    ).scalar()
    return (
        inventors.filter(F.isnull("label"))
        .join(predict(shown, train(shown), key), key, "left")
        .withColumn("predicted_country", F.coalesce("predicted", commonest))
        .select("inventor_id", "held_out", "predicted_country", "confidence")
        .fillna(0.0, "confidence")
    )


def prediction_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each of the three jobs is right on its held-out rows, by tenths of confidence.

    Use it to choose the confidence from which predictions are accepted. Rows without a prediction do not count.
    """
    sources = SourceFolder(spark, source_dir)
    hidden_patent = _has_id_suffix("patent_id", _HOLDOUT_PATENT_SUFFIXES)
    hidden_inventor = _has_id_suffix("inventor_id", _HOLDOUT_INVENTOR_SUFFIXES)
    answers = {
        resolve_unknown_assignees: _read_assignee_labels(sources).filter(hidden_patent),
        resolve_unknown_inventors: _read_inventor_labels(sources).filter(hidden_patent),
        impute_inventor_country: _get_country_labels(open_warehouse(spark, source_dir))
        .drop("name")
        .filter(hidden_inventor),
    }

    def score(job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        key = answers[job].drop("label").columns
        predictions = job(spark, source_dir).toDF(
            *key, "held_out", "predicted", "confidence"
        )
        band = (F.floor(F.col("confidence") * 10) / 10).alias("confidence_from")
        return (
            predictions.filter("held_out AND predicted IS NOT NULL")
            .join(answers[job], key)
            .groupBy(F.lit(job.__name__).alias("job"), band)
            .agg(
                F.count("*").alias("predictions"),
                F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
            )
        )

    scores = union_all(
        run_concurrently(spark, *(partial(score, job) for job in answers))
    )
    return scores.withColumn("accuracy", F.col("correct") / F.col("predictions"))
