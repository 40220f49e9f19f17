"""Word-level language identification for code-switched text, using a conditional random field (CRF)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.llm.arrays import (
    distinct,
    from_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from patentloom.llm.crf import Features, LinearChainCRF
from patentloom.llm.frames import Stored, limit_arrow_batch_size, select_texts
from patentloom.llm.words import EncodedWords

UNDETERMINED = "und"
_NON_LETTER_PATTERN = r"^\PL+|[^\pL\pM]+"
_PREDICTION_SCHEMA = "lang string, score double, segments array<struct<first_word: long, n_words: long, lang: string>>"
# Split scripts written without spaces into tokens roughly equivalent to a word.
_UNSPACED_WORD = r"([\p{Han}\p{Hiragana}\p{Katakana}]|[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]{1,4})"
_LEARNERS, _EPOCHS, _MIN_STEPS = 6, 2, 40
_BATCH_SHAPE = (96, 32)
_MEAN_RUN_WORDS = 16
_LEARNING_RATES = (0.08, 0.4)


def extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Return the words that contain a letter, lowercased and stripped of non-letter characters."""
    return EncodedWords.of(
        pc.replace_substring_regex(texts, _UNSPACED_WORD, r" \1 ")
    ).stripped(_NON_LETTER_PATTERN)


def _sample_code_switched_batch(
    words: EncodedWords, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a batch of sequences and labels by concatenating short word spans, sampling languages uniformly."""
    lengths = np.diff(words.offsets)
    size = np.prod(_BATCH_SHAPE)
    sample_weights = (lengths > 0) / np.bincount(labels)[labels]
    text_indices = rng.choice(
        len(labels), size, p=sample_weights / sample_weights.sum()
    )
    span_lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, size), lengths[text_indices]
    )
    starts = words.offsets[text_indices] + rng.integers(
        lengths[text_indices] - span_lengths + 1
    )
    return words.codes[concat_ranges(starts, span_lengths)[:size]], np.repeat(
        labels[text_indices], span_lengths
    )[:size].reshape(_BATCH_SHAPE)


def _train_partition(
    crf: LinearChainCRF, languages: list[str], partition: pa.Table, epoch: int
) -> LinearChainCRF:
    """Run one learner's AdaGrad steps, sampling at least as many words as its partition contains."""
    partition = partition.sort_by([("lang", "ascending"), ("rank", "ascending")])
    words = extract_normalized_words(partition["text"].combine_chunks())
    labels = np.array([languages.index(lang) for lang in partition["lang"].to_pylist()])
    features = Features.of(words)
    rng = np.random.default_rng([epoch, partition["learner"][0].as_py()])
    accumulators = [np.ones_like(weights) for weights in crf]
    steps = math.ceil(len(words.codes) / math.prod(_BATCH_SHAPE))
    for _ in range(max(steps, _MIN_STEPS) if steps else 0):
        codes, targets = _sample_code_switched_batch(words, labels, rng)
        gradients = crf.gradient(features.take(codes), targets)
        for weights, gradient, accumulator, rate in zip(
            crf, gradients, accumulators, _LEARNING_RATES, strict=True
        ):
            accumulator += gradient**2
            weights += rate / (epoch + 1) * gradient / np.sqrt(accumulator)
    return crf


def _tag_languages(
    languages: list[str], crf: LinearChainCRF, texts: pa.Array
) -> pa.StructArray:
    words = extract_normalized_words(texts)
    lengths = np.diff(words.offsets)
    text_indices = parent_indices(words.offsets)
    marginals = np.empty((0, len(languages)))
    if len(text_indices):
        potentials = crf.potentials(Features.of(words)).take(words.codes, axis=0)
        marginals, _ = crf.forward_backward(potentials, lengths)

    scores = np.stack(
        [np.bincount(text_indices, probs, len(lengths)) for probs in marginals.T]
    ) / np.maximum(lengths, 1)
    names = pa.array([*languages, UNDETERMINED])
    tags = marginals.argmax(axis=1)
    boundaries = distinct(np.concatenate([run_offsets(tags), words.offsets]))
    starts = boundaries[:-1]
    segments = pa.StructArray.from_arrays(
        [
            starts - words.offsets[text_indices[starts]],
            np.diff(boundaries),
            names.take(tags[starts]),
        ],
        ["first_word", "n_words", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            names.take(np.where(lengths > 0, scores.argmax(axis=0), len(languages))),
            scores.max(axis=0).round(6),
            to_lists(segments, np.searchsorted(boundaries, words.offsets)),
        ],
        ["lang", "score", "segments"],
    )


class LanguageTagger(NamedTuple):
    """A trained CRF and the languages its labels map to; see :func:`fit_language_tagger`."""

    languages: list[str]
    field: Broadcast

    def verdict(self, text: Column | str) -> Column:
        """Return the prediction for a text as a ``lang, score, segments`` struct; see :meth:`identify`."""
        languages, broadcast_weights = self

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return _tag_languages(
                languages, LinearChainCRF(*broadcast_weights.value), texts
            )

        return predict_language(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang, score, segments`` for every row, without a shuffle.

        All words containing a letter are tagged as one sequence; scripts without spaces are first split into word-sized
        tokens. ``segments`` holds the contiguous single-language spans. ``lang`` is the language with the highest
        expected fraction of words, with ties broken alphabetically, and ``score`` is that fraction. Null texts and
        texts without letters get ``und`` with score 0. A long text needs about 40 bytes per word per language on a
        single worker.
        """
        return (
            select_texts(docs)
            .select("doc_id", self.verdict("text").alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep documents in which one language covers at least ``min_score`` of the words, preserving all columns."""
        return docs.filter(
            self.verdict(F.col("text").cast("string"))["score"] >= min_score
        )


def _sample_training_data(
    labelled: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample distinct texts by hash as ``lang, text, rank, learner``, assigning every language to every learner."""
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts.items()
            for value in (lang, 2 * per_language / count)
        )
    )
    normalized_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sampled = labelled.filter(normalized_hash < fractions[F.col("lang")]).distinct()
    window = Window.partitionBy("lang")
    ranked = sampled.withColumns(
        {
            "rank": F.row_number().over(window.orderBy(normalized_hash, "text")) - 1,
            "drawn": F.count("*").over(window),
        }
    )
    first_learner = F.col("rank") % _LEARNERS
    learners = F.sequence(
        first_learner,
        F.lit(_LEARNERS - 1),
        F.least("drawn", F.lit(_LEARNERS)).cast("int"),
    )
    selected = ranked.filter(F.col("rank") < per_language)
    return selected.select("lang", "text", "rank", F.explode(learners).alias("learner"))


def _train_epoch(
    sample: DataFrame, languages: list[str], crf: LinearChainCRF, epoch: int
) -> LinearChainCRF:
    """Train a copy of the CRF on each learner's partition and average the resulting weights."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(tuple(crf))

    def train_learner(partition: pa.Table) -> pa.Table:
        weights = _train_partition(
            LinearChainCRF(*map(np.copy, broadcast_weights.value)),
            languages,
            partition,
            epoch,
        )
        columns = [
            partition["learner"][:1],
            *(to_lists(matrix.ravel(), [0, matrix.size]) for matrix in weights),
        ]
        return pa.table(columns, ["learner", *LinearChainCRF._fields])

    partitions = sample.repartitionByRange(_LEARNERS, "learner").groupBy("learner")
    trained = partitions.applyInArrow(
        train_learner, "learner int, emissions array<float>, transitions array<float>"
    ).toArrow()
    flat_weights = (
        from_lists(trained.sort_by("learner")[name].combine_chunks())[0]
        for name in LinearChainCRF._fields
    )
    return LinearChainCRF(
        *(
            values.reshape(trained.num_rows, -1, len(languages)).mean(axis=0)
            for values in flat_weights
        )
    )


def fit_language_tagger(
    labelled: DataFrame, per_language: int = 1000, max_languages: int = 64
) -> LanguageTagger:
    """Train on ``text`` and ``lang``, using a hash sample of at most ``per_language`` distinct texts per language.

    Document-level labels are sufficient: word spans are concatenated into synthetic code-switched sequences. Several
    learners train on partitions of the sample, and their weights are averaged after each epoch (McDonald, Hall and
    Mann, 2010). The model needs 1 MB per language, and six times that on the driver, so input with more than
    ``max_languages`` labels is rejected. Rows with no language or no letters are ignored; if none remain, the only
    language is ``und``, and it is predicted with score 1 for every text containing a letter.
    """
    spark = labelled.sparkSession
    limit_arrow_batch_size(spark)
    labelled = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter("lang IS NOT NULL")
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    # Sampling is over distinct texts, so duplicates must not lower the sampling fraction.
    counts = dict(
        labelled.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise SourceError(
            f"The column lang holds more than {max_languages} values. Clean it, or raise max_languages."
        )
    training_data = _sample_training_data(
        labelled, counts or {UNDETERMINED: 1}, per_language
    )
    with Stored(training_data, languages=F.collect_set("lang")) as sample:
        languages = sorted(sample.figures["languages"]) or [UNDETERMINED]
        crf = LinearChainCRF.blank(len(languages))
        for epoch in range(_EPOCHS if sample.count else 0):
            crf = _train_epoch(sample.rows, languages, crf, epoch)
    return LanguageTagger(languages, spark.sparkContext.broadcast(tuple(crf)))
