"""Deduplicate text across the corpus: near-duplicate paragraphs, and exact passages embedded in other paragraphs."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_offsets,
    window_hashes,
)
from patentloom.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Stored,
    to_keyed_texts,
    sparse_left_join,
)
from patentloom.llm.jaccard import (
    Banding,
    TextSplitter,
    SimilarityConfig,
    cluster_by_similarity,
)
from patentloom.llm.passages import find_repeated_passages
from patentloom.llm.words import EncodedWords
from patentloom.session import default_settings

_MAX_PERMUTATIONS = 64
# Let AQE avoid sorts by using a shuffled hash join whenever all partitions on one side fit within this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
_PARAGRAPH_KEY_TYPE = f"struct<doc: {DOCUMENT_KEY_TYPE}, line: int, n_lines: int>"


def _compute_minhashes(
    words: EncodedWords, shingle_words: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's MinHash signature over ``length`` random permutations, and its shingle count.

    Texts shorter than one shingle are padded to the shingle size.
    """
    lengths = np.diff(words.offsets)
    padded_lengths = np.maximum(lengths, shingle_words)
    counts = padded_lengths - shingle_words + 1
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_lengths - lengths), 0
    )
    hashes = window_hashes(padded, range(shingle_words))[
        concat_ranges(to_offsets(padded_lengths)[:-1], counts)
    ]
    values = (hashes >> 32).astype(np.uint32) | 1
    starts = counts.cumsum() - counts
    factors = mix64(np.arange(length)).astype(np.uint32) | 1
    return (
        np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors], axis=1
        ),
        counts,
    )


def _split_paragraphs(
    min_words: int, batch: pa.RecordBatch
) -> tuple[pa.Array, pa.Array, EncodedWords]:
    """Return every non-blank line, and every run of lines under ``min_words`` words that totals at least that many."""
    doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    lines = doc_lines.flatten()
    offsets = to_offsets(doc_lines.value_lengths().to_numpy())
    words = EncodedWords.of(lines)
    doc_idx = parent_indices(offsets)
    is_long = np.diff(words.offsets) >= min_words
    runs = run_offsets(2 * doc_idx + is_long)
    is_multiline = (
        ~is_long[runs[:-1]]
        & (np.diff(runs) > 1)
        & (np.diff(words.offsets[runs]) >= min_words)
    )
    non_blank = np.flatnonzero(np.diff(words.offsets))
    starts = np.append(non_blank, runs[:-1][is_multiline])
    ends = np.append(non_blank + 1, runs[1:][is_multiline])

    line_fields = np.int32([ends - 1 - offsets[doc_idx[starts]], ends - starts])
    keys = pa.StructArray.from_arrays(
        [batch["doc"].take(doc_idx[starts]), *line_fields], ["doc", "line", "n_lines"]
    )
    texts = pa.concat_arrays(
        [
            lines.take(non_blank),
            pc.binary_join(to_lists(lines, runs).filter(is_multiline), "\n"),
        ]
    )
    lengths = words.offsets[ends] - words.offsets[starts]
    codes = words.codes[concat_ranges(words.offsets[starts], lengths)]
    return keys, texts, EncodedWords(words.vocabulary, codes, to_offsets(lengths))


def _select_paragraph_texts(docs: DataFrame) -> DataFrame:
    exploded = docs.select(F.split("text", "\n").alias("lines"), "wanted").select(
        "lines", F.inline("wanted")
    )
    paragraph_lines = F.expr(
        "slice(lines, place.line - place.n_lines + 2, place.n_lines)"
    )
    return exploded.select("id", F.array_join(paragraph_lines, "\n").alias("text"))


def _find_novel_lines(
    min_words: int, size: int, threshold: float, text: str, first: str
) -> list[int]:
    """Return the lines with content missing from the cluster's ``first`` paragraph, as offsets from the last line.

    A word is covered if it is in a shingle shared with ``first``. In a multi-line paragraph, a line is novel if its
    coverage is below ``threshold``. A single-line paragraph is novel if it has ``min_words`` uncovered words in a row.
    """

    def iter_shingles(paragraph: bytes) -> Iterator[tuple]:
        words = paragraph.split()
        return zip(*(words[shift:] for shift in range(size)), strict=False)

    lowercased = text.encode().lower()
    first_shingles = set(iter_shingles(first.encode().lower()))
    offsets = list(
        accumulate((len(line.split()) for line in lowercased.split(b"\n")), initial=0)
    )
    # Masks with one byte per word: mark the start of each shared shingle, then every word it covers.
    start_mask = int.from_bytes(
        bytes(map(first_shingles.__contains__, iter_shingles(lowercased))), "little"
    )
    covered_mask = reduce(
        or_, (start_mask << 8 * shift for shift in range(size))
    ).to_bytes(offsets[-1], "little")
    if len(offsets) == 2:
        return [0] if bytes(min_words) in covered_mask else []
    line_masks = reversed([covered_mask[start:end] for start, end in pairwise(offsets)])
    return [
        reverse_idx
        for reverse_idx, mask in enumerate(line_masks)
        if sum(mask) < threshold * len(mask)
    ]


def find_similar_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``doc, line, n_lines, n_shingles, first_doc, first_line, repeated`` for each near-duplicate paragraph.

    A paragraph is a line of any length. One edit can mask a short line's similarity, so a full run of lines under
    ``min_words`` words is also a paragraph if it totals at least that many; ``line`` is the index of its last line.

    Two paragraphs are linked if the Jaccard similarity of their word shingles reaches ``threshold``. The MinHash LSH
    bands are tuned to find such a pair with probability at least ``recall``, and every candidate is verified exactly.
    Each cluster's first paragraph is omitted. ``doc`` is a struct containing ``doc_id``. ``repeated`` lists the
    paragraph's lines, excluding any with novel content, which a near duplicate can still contain.
    """
    if min_words < shingle_words:
        raise ValueError("A repeat must be at least as long as a shingle.")

    @F.arrow_udf("array<int>")
    def find_novel_lines_udf(texts: pa.Array, first_texts: pa.Array) -> pa.Array:
        compare = partial(_find_novel_lines, min_words, shingle_words, threshold)
        return pa.array(
            map(compare, texts.to_pylist(), first_texts.to_pylist()),
            pa.list_(pa.int32()),
        )

    banding = Banding.tuned(threshold, recall, _MAX_PERMUTATIONS)
    config = SimilarityConfig(
        shingle_words,
        threshold,
        banding,
        _compute_minhashes,
        difference=find_novel_lines_udf,
    )
    splitter = TextSplitter(
        _PARAGRAPH_KEY_TYPE,
        partial(_split_paragraphs, min_words),
        _select_paragraph_texts,
    )
    clusters = cluster_by_similarity(
        to_keyed_texts(docs), config, splitter, only_later=True
    )
    # A multi-line paragraph can match one of its own lines, which does not make it a duplicate.
    duplicates = clusters.rows.filter(
        "first.doc != place.doc OR first.line <= place.line - place.n_lines"
    )
    covered = (
        "array_except(sequence(place.n_lines - 1, 0), coalesce(difference, array()))"
    )
    repeated = f"transform({covered}, back -> place.line - back) AS repeated"
    return duplicates.selectExpr(
        "place.*",
        "n_shingles",
        "first.doc AS first_doc",
        "first.line AS first_line",
        repeated,
    )


def _passage_spans(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the character spans of the passages, merging overlaps and including one trailing space if present."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_whitespace = (code_points == 32) | (code_points - 9 < 5)
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts, ends = np.sort(starts), np.sort(ends)
    for group_start, group_end in pairwise(
        [0, *np.flatnonzero(starts[1:] >= ends[:-1]) + 1, len(starts)]
    ):
        end = word_bounds.item(2 * ends[group_end - 1] - 1)
        yield word_bounds.item(2 * starts[group_start]), end + text.startswith(" ", end)


def _line_spans(lines: list[str], removed: set[int]) -> Iterator[tuple[int, int]]:
    """Yield each removed line's character span with its trailing newline, or leading one if no later line is kept."""
    offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
    last_kept = max(set(range(len(lines))) - removed, default=len(lines))
    for line_idx in removed:
        yield offsets[line_idx] - (line_idx > last_kept), offsets[line_idx + 1] - (
            line_idx > last_kept
        )


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove the spans, which may overlap, from the text. Text that started a line still starts one."""
    parts, cursor = [], 0
    for start, end in [*sorted(spans), (len(text), len(text))]:
        if start > cursor:
            if parts and text[cursor - 1] == "\n" and not parts[-1].endswith("\n"):
                parts.append("\n")
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join(parts)


def _find_long_repeat_runs(
    lines: list[str], repeated: set[int], min_words: int
) -> set[int]:
    """Return the line indices in repeated runs of at least ``min_words`` words. Blank lines do not end a run."""
    word_counts = {
        idx: n_words
        for idx, line in enumerate(lines)
        if (n_words := len(line.encode().split()))
    }
    runs = (
        list(run)
        for is_repeated, run in groupby(word_counts, lambda idx: idx in repeated)
        if is_repeated
    )
    return {
        idx
        for run in runs
        if sum(map(word_counts.get, run)) >= min_words
        for idx in run
    }


def _strip_repeats(
    min_words: int, text: str, repeated: np.ndarray | None, *passages: np.ndarray | None
) -> tuple[str, int, int]:
    """Return the deduplicated text and counts of lines removed as paragraphs and characters removed only as passages."""
    lines = text.split("\n")
    removed = (
        set()
        if repeated is None
        else _find_long_repeat_runs(lines, set(repeated.tolist()), min_words)
    )
    spans = list(_line_spans(lines, removed)) if removed else []
    line_deduped = _without(text, spans)
    deduped = (
        line_deduped
        if passages[0] is None
        else _without(text, [*spans, *_passage_spans(text, *passages)])
    )
    return deduped, len(removed), len(line_deduped) - len(deduped)


def _find_repeats(
    docs: DataFrame, min_words: int, shingle_words: int, threshold: float, recall: float
) -> Stored:
    """Return ``doc, repeats`` with the duplicate ``lines`` and ``passages`` of documents that may have text removed."""
    duplicates = find_similar_paragraphs(
        docs, min_words, shingle_words, threshold, recall
    )
    per_document = duplicates.groupBy("doc").agg(
        F.flatten(F.collect_set("repeated")).alias("lines"),
        F.sum(F.col("n_shingles") + shingle_words - 1).alias("words_at_most"),
    )
    with (
        Stored(per_document.filter(F.col("words_at_most") >= min_words)) as paragraphs,
        find_repeated_passages(to_keyed_texts(docs), min_words) as passages,
    ):
        joined = paragraphs.rows.join(passages.rows, "doc", "full")
        return Stored(
            joined.select("doc", F.struct("lines", "passages").alias("repeats"))
        )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Deduplicate text, returning ``doc_id, text, n_removed_paragraphs, n_removed_chars, changed, n_passage_chars``.

    The first paragraph of each :func:`find_similar_paragraphs` cluster, by id and line, is kept. Duplicate lines in the
    others are removed if they reach ``min_words`` words, alone or as a run, so an isolated boilerplate line is kept.
    Sharing a passage does not make paragraphs similar, so every ``min_words``-word window that exactly matches an
    earlier one, in the same or another document, is also removed. ``n_passage_chars`` counts the characters removed
    only by this second step. Both steps search the full texts. Shorter duplicates are kept.

    Every input row is returned. Texts without duplicates, including null and empty ones, are unchanged. Rows with the
    same id and text count as one document and get identical results. Null ids sort last. Each text, however long, is
    processed whole by one worker and needs about twenty times its size in memory.
    """
    with default_settings(docs.sparkSession, _HASH_JOIN_CONF):
        repeats = _find_repeats(docs, min_words, shingle_words, threshold, recall)

    @F.arrow_udf("text string, n_lines int, n_chars int")
    def strip_repeats_udf(
        texts: pa.Array, lines: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (texts, lines, starts, ends)
            ),
            strict=True,
        )
        results = [
            (None, 0, 0) if row[0] is None else _strip_repeats(min_words, *row)
            for row in rows
        ]
        return pa.array(
            results,
            pa.struct(
                {"text": pa.string(), "n_lines": pa.int32(), "n_chars": pa.int32()}
            ),
        )

    joined = sparse_left_join(to_keyed_texts(docs), repeats, "doc")
    n_removed_chars = F.coalesce(F.length("text") - F.length("left.text"), F.lit(0))
    text_with_repeats = F.when(F.isnotnull("repeats"), F.col("text"))
    deduped = strip_repeats_udf(
        text_with_repeats,
        "repeats.lines",
        "repeats.passages.start",
        "repeats.passages.end",
    )
    return joined.withColumn("left", deduped).select(
        "doc.doc_id",
        F.coalesce("left.text", "text").alias("text"),
        F.col("left.n_lines").alias("n_removed_paragraphs"),
        n_removed_chars.alias("n_removed_chars"),
        (n_removed_chars > 0).alias("changed"),
        F.col("left.n_chars").alias("n_passage_chars"),
    )
