from itertools import groupby

import pytest

from patentloom.llm import queries
from patentloom.llm.repeats import remove_repeats
from tests.checks import to_multiset
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingles,
    label_connected_components,
    words,
)


def remove_repeats_brute_force(
    texts: dict[int, str], min_words: int = 50
) -> dict[int, list[str]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        lines = list(enumerate(text.split("\n")))
        shingle_sets |= {
            (doc_id, i, 1): shingles(line, 5) for i, line in lines if words(line)
        }
        for is_short, run in groupby(
            lines, lambda line: len(words(line[1])) < min_words
        ):
            line_numbers, run_lines = zip(*run, strict=True)
            if is_short and len(words(" ".join(run_lines))) >= min_words:
                shingle_sets[doc_id, line_numbers[-1], len(line_numbers)] = shingles(
                    " ".join(run_lines), 5
                )
    inverted_index = {}
    for block, block_shingles in shingle_sets.items():
        for shingle in block_shingles:
            inverted_index.setdefault(shingle, []).append(block)
    candidate_pairs = {
        (a, b)
        for blocks in inverted_index.values()
        for a in blocks
        for b in blocks
        if a < b
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    canonical = label_connected_components(
        {block for edge in edges for block in edge}, edges
    )
    block_lines = {
        (doc_id, last, count): {(doc_id, last - offset) for offset in range(count)}
        for doc_id, last, count in shingle_sets
    }
    repeated_lines = set()
    for block in (
        block
        for block in canonical
        if not block_lines[block] & block_lines[canonical[block]]
    ):
        block_words = [
            (line, word)
            for line in sorted(block_lines[block])
            for word in words(texts[line[0]].split("\n")[line[1]])
        ]
        match_starts = [
            i
            for i in range(len(block_words))
            if tuple(word for _, word in block_words[i : i + 5])
            in shingle_sets[canonical[block]]
        ]
        matched_positions = {
            i for start in match_starts for i in range(start, start + 5)
        }
        for line in block_lines[block]:
            match_mask = "".join(
                "k" if i in matched_positions else "-"
                for i in range(len(block_words))
                if block_words[i][0] == line
            )
            if "-" * min_words not in match_mask and (
                block[2] == 1 or 5 * match_mask.count("k") >= 4 * len(match_mask)
            ):
                repeated_lines.add(line)

    seen_windows, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        token_lines = [
            (doc_id, i) for i, line in enumerate(text.split("\n")) for _ in words(line)
        ]
        tokens = words(text)
        windows = [
            tuple(tokens[start : start + min_words])
            for start in range(len(tokens) - min_words + 1)
        ]
        first_starts = {
            window: start for start, window in reversed(list(enumerate(windows)))
        }
        repeat_starts = [
            start
            for start, window in enumerate(windows)
            if window in seen_windows or first_starts[window] + min_words <= start
        ]
        removed_positions = {
            i for start in repeat_starts for i in range(start, start + min_words)
        }
        for is_repeated, run in groupby(
            enumerate(token_lines), lambda entry: entry[1] in repeated_lines
        ):
            if is_repeated and len(span := dict(run)) >= min_words:
                removed_positions.update(span)
        seen_windows.update(windows)
        remaining_words[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return remaining_words


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    rows = queries.texts_without_repeats(spark, sample_dir).collect()
    assert {row.doc_id: words(row.text) for row in rows} == remove_repeats_brute_force(
        sample_texts
    )
    assert all(row.changed == (row.text != sample_texts[row.doc_id]) for row in rows)


def test_removes_injected_repeats_and_preserves_other_text(spark):
    paragraph = generate_text(1, 90)
    passage = generate_text(2, 50)
    short_text = generate_text(3, 49)
    long_text = generate_text(4, 50_000)
    reformatted_passage = passage.replace(" ", "\n", 7).upper()
    cases = [
        (1, f"intro\n{paragraph}\nend", f"intro\n{paragraph}\nend"),
        (2, f"intro\n{apply_random_edits(paragraph, 0, 1)}\nend\n", ""),
        (3, f"{paragraph}\n{paragraph}", ""),
        (
            4,
            f"{generate_text(5, 40)} q {passage} r",
            f"{generate_text(5, 40)} q {passage} r",
        ),
        (5, f"{generate_text(6, 40)} é {passage} t", f"{generate_text(6, 40)} é t"),
        (5, f"{generate_text(6, 40)} é {passage} t", f"{generate_text(6, 40)} é t"),
        (6, f"u {reformatted_passage}\nv", "u \nv"),
        (7, short_text, short_text),
        (8, short_text, short_text),
        (9, long_text, long_text),
        (9, long_text, long_text),
        (None, long_text, ""),
        (10, None, None),
        (11, "", ""),
        (
            12,
            f"preface\n{apply_random_edits(paragraph, 0, 1)}\nclose\n",
            "preface\nclose\n",
        ),
        (13, f"own intro\n{paragraph}\nfinish", "own \nfinish"),
        (14, f"opening\n{paragraph}", "opening"),
    ]
    result_df = remove_repeats(create_documents_df(spark, [row[:2] for row in cases]))
    expected = [
        (doc_id, after, len(before or "") - len(after or ""))
        for doc_id, before, after in cases
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_removed_chars")
    ) == to_multiset(expected)


def test_removes_all_text_from_exact_duplicate_with_mixed_line_lengths(spark):
    text = "\n".join([generate_text(1, 30), generate_text(2, 60), generate_text(3, 30)])
    result_df = remove_repeats(create_documents_df(spark, [(1, text), (2, text)]))
    assert to_multiset(result_df.select("doc_id", "text", "changed")) == to_multiset(
        [(1, text, False), (2, "", True)]
    )


def test_min_length_applies_per_span_not_per_line(spark):
    lines = [
        generate_text(1, 25),
        generate_text(2, 48),
        generate_text(3, 2),
        generate_text(4, 21),
    ]
    footer = generate_text(5, 20)
    line_a = generate_text(6, 30)
    line_b = generate_text(7, 30)
    edited_line = " ".join(
        "new" if i in (0, 21) else word for i, word in enumerate(lines[1].split())
    )
    unchanged = [
        "\n".join(lines),
        f"{line_a}\n{generate_text(8, 60)}\n{line_b}\nthe end\n{footer}",
        f"{footer}\n{generate_text(9, 60)}\n{line_a}",
        f"{lines[1]}\n{generate_text(10, 60)}\n{footer}",
        f"its own title\n{generate_text(11, 49)}",
    ]
    cases = [
        *zip(unchanged, unchanged, strict=True),
        ("\n".join([lines[0], edited_line, *lines[2:]]), ""),
        (
            f"{generate_text(12, 40)}\n{line_b} x\n\nThe  End\n{line_a} y\nlast",
            f"{generate_text(12, 40)}\n\nlast",
        ),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, enumerate(before for before, _ in cases))
    )
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == [after for _, after in cases]
    assert [row.n_removed_paragraphs for row in rows] == [0, 0, 0, 0, 0, 4, 3]


@pytest.mark.parametrize("between", ["\n", " "])
def test_text_appended_to_near_duplicate_is_kept_exactly_once(spark, between):
    original, appended = (
        between.join(generate_text(seed, 20) for seed in seeds)
        for seeds in (range(100), range(100, 115))
    )
    rows = sorted(
        remove_repeats(
            create_documents_df(
                spark, enumerate([original, original + between + appended, appended])
            )
        ).collect()
    )
    assert [row.text for row in rows] == [original, appended, ""]
    assert [row.n_passage_chars for row in rows] == (
        [0, 0, 0] if between == "\n" else [0, len(original) + 1, len(appended)]
    )


def test_preserves_unique_line_at_any_position(spark):
    lines = [generate_text(seed, 13) for seed in range(40)]
    unique_lines = [
        " ".join(f"new{i}x{pos}" for pos in range(1 + 4 * i)) for i in range(11)
    ]
    texts = [
        "\n".join([*lines[: 4 * i], line, *lines[4 * i :]])
        for i, line in enumerate(unique_lines)
    ]
    rows = sorted(
        remove_repeats(
            create_documents_df(spark, enumerate(["\n".join(lines), *texts]))
        ).collect()
    )
    assert [row.text for row in rows] == ["\n".join(lines), *unique_lines]


def test_removes_repeats_within_document_and_preserves_first_window(spark):
    passage = generate_text(1, 80)
    cases = [
        (
            f"one {passage} two {passage} three {passage} four",
            f"one {passage} two three four",
        ),
        ("la " * 99 + "end", "la " * 99 + "end"),
        ("ha " * 100 + "end", "ha " * 50 + "end"),
        ("to and fro " * 400 + "end", "to and fro " * 17 + "end"),
    ]
    rows = sorted(
        remove_repeats(
            create_documents_df(spark, enumerate(before for before, _ in cases))
        ).collect()
    )
    assert [row.text for row in rows] == [after for _, after in cases]


def test_matches_brute_force_when_all_documents_share_a_passage(spark):
    passage = generate_text(0, 120).split()
    excerpts = [" ".join(passage[seed % 40 : 70 + seed % 51]) for seed in range(150)]
    texts = {
        seed: f"{generate_text(seed + 1, 30 + seed)} {excerpt} {generate_text(-seed - 1, 99)}"
        for seed, excerpt in enumerate(excerpts)
    }
    rows = remove_repeats(create_documents_df(spark, texts.items())).collect()
    assert {row.doc_id: words(row.text) for row in rows} == remove_repeats_brute_force(
        texts
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
