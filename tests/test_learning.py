import math
import re
from collections import Counter

import pytest

from patentloom.definitions import inline_dependencies
from patentloom.learning import gaps
from tests.checks import (
    to_multiset,
    get_reference_rows,
    collect_shuffle_metrics,
    sql_rows,
)
from tests.inputs import NULL_VALUES, generate_edge_case_tables, write_tables

INVENTOR_MENTIONS_SQL = """-- needs: source_inventors
    SELECT patent_id, inventor_sequence, min(inventor_id) FROM source_inventors
    WHERE patent_id IS NOT NULL AND inventor_sequence IS NOT NULL GROUP BY ALL"""
ASSIGNEE_MENTIONS_SQL = """-- needs: source_assignees, source_assignee_names
    SELECT patent_id, assignee_sequence, min(disamb_assignee_id_20251231)
    FROM source_assignees JOIN source_assignee_names USING (patent_id, assignee_sequence)
    WHERE raw_assignee_organization IS NOT NULL GROUP BY ALL"""
INVENTOR_COUNTRIES_SQL = """-- needs: clean_inventors
    SELECT inventor_id, nullif(country, 'Unknown') FROM clean_inventors WHERE inventor_id IS NOT NULL"""


def check_holdout_predictions(
    result, source_dir: str, labels_sql: str, suffixes: str
) -> tuple[list[tuple], Counter]:
    """Validate a job's output rows and return its holdout (prediction, label) pairs and training label counts."""
    labels = {
        row[:-1]: row[-1]
        for row in sql_rows(source_dir, inline_dependencies(labels_sql))
    }
    held_out = {
        key for key, label in labels.items() if label and key[0][-1] in suffixes
    }
    train_labels = Counter(
        label for key, label in labels.items() if label and key not in held_out
    )
    rows = result.collect()
    assert to_multiset(row[:-2] for row in rows) == to_multiset(
        (*key, key in held_out) for key in labels if key in held_out or not labels[key]
    )
    assert all(
        (row[-2] is None or row[-2] in train_labels) and 0 <= row["confidence"] <= 1
        for row in rows
    )
    return [
        (row[-2], labels[row[:-3]]) for row in rows if row["held_out"]
    ], train_labels


def accuracy(predictions: list[tuple]) -> float:
    return sum(predicted == actual for predicted, actual in predictions) / len(
        predictions
    )


def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, awkward_dir, tmp_path
):
    def is_held_out(patent_id, label):
        return (
            patent_id not in NULL_VALUES
            and patent_id[-1] in "05"
            and label not in NULL_VALUES
        )

    tables = generate_edge_case_tables()
    tables["raw_inventors"] = [
        (patent, "leak" if is_held_out(patent, label) else label, *rest)
        for patent, label, *rest in reversed(tables["raw_inventors"])
    ]
    tables["raw_assignees"] = [
        (patent, sequence, "leak" if is_held_out(patent, label) else label)
        for patent, sequence, label, *_ in reversed(tables["raw_assignees"])
    ]
    changed_dir = write_tables(tmp_path, **tables)
    for job in (gaps.resolve_unknown_assignees, gaps.resolve_unknown_inventors):
        assert to_multiset(job(spark, changed_dir)) == to_multiset(
            job(spark, awkward_dir)
        )


def unit_vectors(source_dir: str) -> dict[str, dict[str, float]]:
    term_counts = {
        patent: Counter(
            re.findall(
                r"[^\W\d_]+",
                f"{title or ''} {abstract * (abstract != 'No abstract available')}".lower(),
            )
        )
        for patent, title, _, _, abstract in get_reference_rows(
            source_dir, "clean_patents"
        )
    }
    doc_freq = Counter(word for counts in term_counts.values() for word in counts)
    vectors = {}
    for patent, counts in term_counts.items():
        weights = {
            word: n * math.log(len(term_counts) / doc_freq[word])
            for word, n in counts.items()
            if doc_freq[word] * 20 <= len(term_counts)
        }
        vectors[patent] = {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }
    return vectors


def norm_of_sum(vectors) -> float:
    total = Counter()
    for vector in vectors:
        total.update(vector)
    return math.hypot(*total.values())


def test_alphabetically_middle_coinventor_disambiguates_same_name_inventors(
    spark, tmp_path
):
    teams = [
        ("11", "kim1", "Meyer"),
        ("12", "kim2", "Novak"),
        ("13", None, "Meyer"),
        ("14", None, "Novak"),
    ]
    mentions = [
        (patent, inventor, "Jo", last, None, str(sequence))
        for patent, kim_id, middle in teams
        for sequence, (inventor, last) in enumerate(
            [(kim_id, "Kim"), ("a", "Abel"), (middle, middle), ("z", "Zorn")]
        )
    ]
    resolved = gaps.resolve_unknown_inventors(
        spark, write_tables(tmp_path, raw_inventors=mentions)
    )
    assert to_multiset(resolved.select("patent_id", "predicted_id")) == to_multiset(
        [("13", "kim1"), ("14", "kim2")]
    )


def test_ids_are_not_shuffled_with_every_feature(spark, tmp_path, shuffled):
    # Synthetic inventors, each with one training patent and one holdout patent.
    inventors = [
        (f"{i:02d}" * 2500, f"Given{i}", f"Family{i}", "place", "0") for i in range(40)
    ]
    rows = [
        (f"{i}{suffix}", *inventor)
        for i, inventor in enumerate(inventors)
        for suffix in "01"
    ]
    resolved = gaps.resolve_unknown_inventors(
        spark, write_tables(tmp_path, raw_inventors=rows)
    )
    assert {row[0]: row["predicted_id"] for row in resolved.collect()} == {
        row[0]: row[1] for row in rows[::2]
    }
    assert sum(
        shuffle.size
        for shuffle in shuffled + collect_shuffle_metrics(resolved)
        if "clue" in shuffle.columns
    ) < 5000 * len(inventors)


def test_team_size_threshold_does_not_change_predictions(
    spark, awkward_dir, monkeypatch
):
    expected = to_multiset(gaps.resolve_unknown_inventors(spark, awkward_dir))
    monkeypatch.setattr(gaps, "LARGEST_TEAM", 2)
    assert to_multiset(gaps.resolve_unknown_inventors(spark, awkward_dir)) == expected
