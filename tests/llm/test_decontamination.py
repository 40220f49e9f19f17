import re
from collections import Counter, defaultdict

import pytest

from patentloom.llm import decontamination, queries
from patentloom.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def tokenise(text: str) -> list[str]:
    return re.sub(r"[^\w\s]", "", text.lower()).split()


def find_matched_positions(text: str, item: str) -> set[int]:
    doc_words = tokenise(text)
    item_words = tokenise(item)
    matched = set()
    for start in range(len(doc_words) - 12):
        for item_start in range(len(item_words) - 12):
            window_matches = {
                start + i
                for i in range(13)
                if doc_words[start + i] == item_words[item_start + i]
            }
            matched |= window_matches if len(window_matches) >= 11 else set()
    return matched


def test_overlaps_with_substitutions_match_brute_force(spark):
    items = dict(
        enumerate([generate_text(0, 13), generate_text(1, 20), generate_text(2, 150)])
    )
    leaks = [
        apply_random_edits(
            items[seed % 3], seed, seed % 5 * (12 if seed % 3 == 2 else 1)
        )
        for seed in range(45)
    ]
    texts = {
        seed: f"{generate_text(seed + 10, 2 * seed)} {leak} {generate_text(seed + 99, seed % 4)}"
        for seed, leak in enumerate(leaks)
    }
    matched = {
        (doc_id, item_id): find_matched_positions(texts[doc_id], items[item_id])
        for doc_id in texts
        for item_id in items
    }
    expected = [
        (*pair, min(positions), max(positions), len(positions))
        for pair, positions in matched.items()
        if positions
    ]
    overlaps_df = find_benchmark_overlaps(
        create_documents_df(spark, texts.items()),
        create_documents_df(spark, items.items(), ITEMS_SCHEMA),
    )
    assert 25 < len(expected) < 45
    assert to_multiset(
        overlaps_df.withColumn("doc", overlaps_df["doc.doc_id"])
    ) == to_multiset(expected)


def test_flag_and_drop_contaminated_handle_edge_cases(spark):
    item = generate_text(0, 20)
    short_item = generate_text(1, 8)
    too_short_item = generate_text(2, 7)
    reformatted = " | ".join(f"{word.upper()}!!" for word in item.split())
    contaminated = [
        (1, reformatted),
        (1, reformatted),
        (None, item),
        (2, f"{generate_text(3, 70_000)} {item}"),
        (3, f"so {short_item} ends"),
    ]
    clean = [
        (4, None),
        (5, ""),
        (6, too_short_item),
        (7, apply_random_edits(short_item, 0, 2)),
        (1, "a clean text of this id"),
    ]
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (3, too_short_item),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, contaminated + clean)
    benchmark_df = create_documents_df(spark, items, ITEMS_SCHEMA)
    expected_flags = [
        (doc_id, True, None, 8, 0) if doc_id == 3 else (doc_id, True, 1, 20, 0)
        for doc_id, _ in contaminated
    ]
    expected_flags += [
        (doc_id, False, None, 0, int(doc_id == 6)) for doc_id, _ in clean
    ]
    assert to_multiset(flag_contaminated(docs_df, benchmark_df)) == to_multiset(
        expected_flags
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        create_documents_df(spark, clean)
    )


def test_query_flags_documents_quoting_benchmark_items(
    spark, sample_dir, sample_database, sample_texts
):
    items = [
        tokenise(text)
        for (text,) in sample_database.sql("SELECT text FROM benchmark").fetchall()
    ]
    ngrams = {
        " ".join(item[start : start + 10])
        for item in items
        for start in range(0, len(item) - 9, 2)
    }
    normalised_texts = {
        doc_id: " ".join(tokenise(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in normalised_texts.items()
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        )
    ) == to_multiset(expected)


def test_query_matches_brute_force_alignment(
    spark, sample_dir, sample_database, sample_texts
):
    benchmark_rows = sample_database.sql(
        "SELECT item_id, text FROM benchmark"
    ).fetchall()
    items = {item_id: tokenise(text) for item_id, text in benchmark_rows}
    postings = defaultdict(list)
    expected = []
    for item_id, words in items.items():
        for pos, word in enumerate(words):
            postings[word].append((item_id, pos))
    for doc_id, text in sample_texts.items():
        words, covered_positions, leaked_ids, short_matches = (
            tokenise(text),
            set(),
            set(),
            set(),
        )
        alignments = Counter(
            (item_id, pos - item_pos)
            for pos, word in enumerate(words)
            for item_id, item_pos in postings[word]
        )
        for (item_id, offset), n_matches in alignments.items():
            item = items[item_id]
            window_size = min(len(item), 13)
            min_matches = window_size - (
                2 if window_size == 13 else 1 if window_size >= 8 else 0
            )
            if n_matches < min_matches:
                continue
            for start in range(
                max(offset, 0), min(len(words), len(item) + offset) - window_size + 1
            ):
                window = range(start, start + window_size)
                if (
                    sum(words[pos] == item[pos - offset] for pos in window)
                    < min_matches
                ):
                    continue
                if window_size < 8:
                    short_matches.add(tuple(item))
                else:
                    covered_positions.update(window)
                    leaked_ids.add(item_id)
        expected.append(
            (
                doc_id,
                bool(leaked_ids),
                min(leaked_ids, default=None),
                len(covered_positions),
                len(short_matches),
            )
        )
    assert any(row[1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == to_multiset(expected)


def test_short_items_match_in_full_with_length_dependent_tolerance(spark, tmp_path):
    items = {
        length: " ".join(f"w{length}x{pos}" for pos in range(length))
        for length in range(1, 15)
    }
    cases = [
        (length, n_edits, seed)
        for length in items
        for n_edits in range(min(length, 3) + 1)
        for seed in range(5)
    ]
    texts = [
        f"{generate_text(seed, seed)} {apply_random_edits(items[length], seed, n_edits)} end"
        for length, n_edits, seed in cases
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_documents_df(spark, items.items(), ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = sorted(queries.benchmark_contamination(spark, str(tmp_path)).collect())
    for row, text, (length, n_edits, _) in zip(rows, texts, cases, strict=True):
        is_contaminated = (
            bool(find_matched_positions(text, items[length]))
            if length >= 13
            else length >= 8 and n_edits <= 1
        )
        assert (row.contaminated, row.first_item) == (
            is_contaminated,
            length if is_contaminated else None,
        )
        assert row.short_matches == (length < 8 and not n_edits)
    strict_df = queries.benchmark_contamination(spark, str(tmp_path), min_words=3)
    assert {row.first_item for row in strict_df.collect()} == {None, *range(3, 15)}


def test_shared_template_does_not_cause_candidate_explosion(spark, monkeypatch):
    template = generate_text(0, 20)
    candidate_counts = []
    original_verify = decontamination._verified
    items, texts = (
        [(n, template + f" {side}{n}" * 9) for n in range(300)]
        for side in ("item", "text")
    )
    near_misses = [
        (1000 + n, " ".join(template.split()[-10:]) + f" a{n} b{n} c{n}")
        for n in range(300)
    ]
    docs_df = create_documents_df(spark, texts + near_misses)
    benchmark_df = create_documents_df(spark, items, ITEMS_SCHEMA)

    def spy_verify(candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, config)

    monkeypatch.setattr(decontamination, "_verified", spy_verify)
    expected_flags = [(n, True, 0, 22, 0) for n, _ in texts] + [
        (n, False, None, 0, 0) for n, _ in near_misses
    ]
    assert (
        to_multiset(flag_contaminated(docs_df, benchmark_df))
        == to_multiset(expected_flags)
        and candidate_counts[0] < 20 * 300
    )

    overlaps_df = find_benchmark_overlaps(
        docs_df.filter("doc_id % 100 = 0"), benchmark_df
    )
    expected = [
        (doc_id, item_id, 0, 19, 20)
        for doc_id in (0, 100, 200)
        for item_id in range(300)
    ]
    assert to_multiset(
        overlaps_df.withColumn("doc", overlaps_df["doc.doc_id"])
    ) == to_multiset(expected)


def test_rejects_masks_that_could_miss_overlaps(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_benchmark_overlaps(
            create_documents_df(spark, []),
            create_documents_df(spark, [], ITEMS_SCHEMA),
            OverlapConfig(masks=("1111111",)),
        )


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, generate_text(0, 30))]
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_documents_df(spark, rows, ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert to_multiset(
        flag_contaminated(
            create_documents_df(spark, rows),
            create_documents_df(spark, [], ITEMS_SCHEMA),
        )
    ) == to_multiset([(1, False, None, 0, 0)])
