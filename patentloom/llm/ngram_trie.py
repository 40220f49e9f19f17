"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017), stored as a memory-mapped Arrow file.

Nodes in each level are sorted by parent and word. ``pointers`` holds the child range of each node in the previous
level. ``words`` holds each child's word id plus the last value before its sibling group, which makes the whole level
monotonic; a child is found by a successor search for its id relative to that base. Each node also stores a few value
bytes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from patentloom.llm.arrays import from_binary, run_offsets, to_offsets
from patentloom.llm.elias_fano import EliasFano, encode
from patentloom.llm.frames import resolve_filesystem

_LEVEL_FIELDS = ("pointers_low", "pointers_high", "words_low", "words_high", "values")


class _Level(NamedTuple):
    pointers: EliasFano
    words: EliasFano
    values: np.ndarray

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node index for each (parent, word) pair, or -1 if not found."""
        group_offsets = run_offsets(parents)
        starts, ends = self.pointers.with_next(parents[group_offsets[:-1]])
        targets = np.repeat(self.words[starts], np.diff(group_offsets)) + words
        positions, is_match = self.words.search(targets)
        return (
            positions
            * (
                is_match
                & (words > 0)
                & (positions <= np.repeat(ends, np.diff(group_offsets)))
            )
            - 1
        )


def iter_node_start_rows(ngrams: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """For each level, yield the row index at which each node starts in the sorted n-grams."""
    is_node_start = np.zeros(len(ngrams[0]), bool)
    for column in ngrams:
        is_node_start |= np.diff(column, prepend=-1) != 0
        yield np.flatnonzero(is_node_start)


def _write_levels(uri: str, levels: Iterable[Sequence[np.ndarray]]) -> int:
    fs, path = resolve_filesystem(uri)
    schema = pa.schema(dict.fromkeys(_LEVEL_FIELDS, pa.binary()))
    with fs.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, schema
    ) as writer:
        for arrays in levels:
            writer.write_batch(
                pa.record_batch([[array.tobytes()] for array in arrays], schema=schema)
            )
    return fs.get_file_info(path).size


def _read_levels(uri: str) -> list[list[np.ndarray]]:
    fs, path = resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as source:
        levels = pa.ipc.open_file(source).read_all().to_batches()
        return [
            [from_binary(column)[0] for column in level.columns] for level in levels
        ]


def write_trie(
    uri: str, ngrams: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> int:
    """Write sorted, distinct n-grams of positive ids with each level's value bytes, and return the file size."""
    levels, parents = [], np.zeros(1, np.int64)
    for column, nodes, level_values in zip(
        ngrams, iter_node_start_rows(ngrams), values, strict=True
    ):
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        words = column[nodes]
        bases = np.repeat(to_offsets(words[pointers[1:] - 1])[:-1], np.diff(pointers))
        levels.append(
            (*encode(pointers), *encode(np.append(0, words + bases)), level_values)
        )
        parents = nodes
    return _write_levels(uri, levels)


def convert_trie(
    source_uri: str,
    target_uri: str,
    convert: Callable[[list[np.ndarray]], Iterable[np.ndarray]],
) -> int:
    """Copy a stored trie, applying ``convert`` to its levels' value bytes, and return the new file size."""
    levels = _read_levels(source_uri)
    values = convert([arrays[-1] for arrays in levels])
    return _write_levels(
        target_uri,
        (
            (*arrays[:-1], level_values)
            for arrays, level_values in zip(levels, values, strict=True)
        ),
    )


class Trie:
    """Reader for a stored trie. The file is memory-mapped if locally mounted, and read into memory otherwise."""

    def __init__(self, uri: str):
        self._levels, n_nodes = [], 1
        for *sequences, values in _read_levels(uri):
            pointers = EliasFano(*sequences[:2])
            words = EliasFano(*sequences[2:])
            n_nodes = pointers[np.array([n_nodes])].item()
            self._levels.append(
                _Level(pointers, words, values.reshape(n_nodes, len(values) // n_nodes))
            )

    def lookup(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the values along each n-gram's path in level order, zero-filled after the longest matching prefix.

        Adjacent n-grams with a common prefix share the searches for that prefix.
        """
        nodes = np.zeros(len(ngrams[0]), np.int64)
        level_values = []
        for level, column, start_rows in zip(
            self._levels, ngrams, iter_node_start_rows(ngrams), strict=True
        ):
            parents = nodes[start_rows]
            active_indices = np.flatnonzero(parents >= 0)
            children = np.full(len(start_rows), -1)
            children[active_indices] = level.children(
                parents[active_indices], column[start_rows[active_indices]]
            )
            nodes = np.repeat(children, np.diff(start_rows, append=len(column)))
            level_values.append(
                level.values.take(nodes, axis=0) * (nodes >= 0)[:, None]
            )
        return np.hstack(level_values)
