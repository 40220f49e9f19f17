"""Synthetic test texts and brute-force reference implementations of the operators."""

import re
from collections.abc import Hashable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Partially overlapping syllable sets for two synthetic languages.
SYLLABLES = {
    "xa": "ka to mi ra su ne po li an el".split(),
    "xb": "sch ung ber ög keit au tz ver an el".split(),
}
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "doc row id first count score kept words bucket group size position edits listed shard a.b".split()


def generate_text(seed: int, n_words: int, lang: str = "xa") -> str:
    rng = Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def similar_pairs(texts: dict, shingle_size: int) -> list[tuple]:
    sets = {
        key: shingles(text, shingle_size) for key, text in texts.items() if words(text)
    }
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


def label_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if root == high else root for node, root in labels.items()
            }
    return labels
