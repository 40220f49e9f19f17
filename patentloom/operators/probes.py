"""Runtime filters that are pushed down to the scan, for looking up a few keys in a large table.

Parquet skips the files, row groups and pages that a predicate on a sorted column rules out. The remaining rows are
matched map-side, so the table is never shuffled just to look up a few keys.
"""

from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.missing import build_in_predicate, literal, quoted
from patentloom.operators.joins import MAX_BROADCAST_ROWS

MAX_KEYS = MAX_BROADCAST_ROWS
_HANDFUL, _MAX_LISTED, _MAX_RANGES = 2000, 256, 32
# Spark pushes a longer IN list down to Parquet only as a min/max range.
_VALUES_PER_LIST = 10
# The driver collects each key's hash and a prefix of at most this many characters.
_KEY_PREFIX_LENGTH = 48


def covering_ranges(keys: Sequence[str], max_ranges: int) -> list[tuple[str, str]]:
    """Return inclusive ranges covering the sorted keys, split where adjacent keys have the shortest common prefix."""
    splits = sorted(
        range(1, len(keys)), key=lambda i: len(commonprefix(keys[i - 1 : i + 1]))
    )
    return [
        (keys[start], keys[end - 1])
        for start, end in pairwise([0, *sorted(splits[: max_ranges - 1]), len(keys)])
    ]


def _or_predicates(predicates: Sequence[str]) -> str:
    mid = len(predicates) // 2
    return (
        f"({_or_predicates(predicates[:mid])} OR {_or_predicates(predicates[mid:])})"
        if mid
        else predicates[0]
    )


def _range_predicate(column: str, low: str, high: str) -> str:
    predicate = (
        f"{quoted(column)} >= {literal(low)} AND {quoted(column)} <= {literal(high)}"
    )
    return (
        predicate
        if len(high) < _KEY_PREFIX_LENGTH
        else f"({predicate} OR startswith({quoted(column)}, {literal(high)}))"
    )


class KeyFilter:
    """A runtime filter on up to ``MAX_KEYS`` distinct non-null values of a string column, collected eagerly."""

    def __init__(self, rows: DataFrame, column: str):
        self.column, key = column, F.col(column)
        prefix = F.when(F.is_valid_utf8(key), F.substring(key, 1, _KEY_PREFIX_LENGTH))
        keys = rows.filter(key.isNotNull()).select(F.xxhash64(key), prefix)
        # Skip the deduplication shuffle for small inputs.
        if len(collected := keys.take(_HANDFUL + 1)) > min(_HANDFUL, MAX_KEYS):
            collected = keys.distinct().take(MAX_KEYS + 1)
        self._hashes = (
            {row[0] for row in collected} if len(collected) <= MAX_KEYS else None
        )
        self._starts = {row[1] for row in collected}

    def narrow(
        self, df: DataFrame, column: str | None = None, is_sorted: bool = True
    ) -> DataFrame:
        """Filter ``df`` to the rows whose ``column`` (by default the filter's own) may match one of the keys.

        There are no false negatives, but false positives are possible, so an exact join must follow. With too many
        keys, ``df`` is returned unfiltered. A table that is not sorted by the column has no pages to skip, so the long
        pushdown predicate is omitted.
        """
        column = column or self.column
        if not self._hashes:
            return df if self._hashes is None else df.limit(0)
        if is_sorted and None not in self._starts:
            prefixes = sorted(self._starts)
            if (
                len(prefixes) <= _MAX_LISTED
                and max(map(len, prefixes)) < _KEY_PREFIX_LENGTH
            ):
                in_lists = [
                    prefixes[i : i + _VALUES_PER_LIST]
                    for i in range(0, len(prefixes), _VALUES_PER_LIST)
                ]
                return df.filter(
                    _or_predicates(
                        [build_in_predicate(column, values) for values in in_lists]
                    )
                )
            df = df.filter(
                _or_predicates(
                    [
                        _range_predicate(column, *bounds)
                        for bounds in covering_ranges(prefixes, _MAX_RANGES)
                    ]
                )
            )
        hashes = df.sparkSession.createDataFrame(
            pa.table({"_probe": pa.array(self._hashes, pa.int64())})
        )
        return df.join(
            F.broadcast(hashes), F.xxhash64(column) == hashes["_probe"], "left_semi"
        )
