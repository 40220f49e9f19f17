"""Tokenise batches of texts into dictionary-encoded word arrays."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patentloom.llm.arrays import (
    hash_rows,
    parent_indices,
    concat_ranges,
    row_keys,
    to_offsets,
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's index into it, and the token offsets of each text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = tokens.flatten().dictionary_encode()
        offsets = to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def stripped(self, pattern: str) -> Self:
        """Apply Unicode lowercasing, remove matches of ``pattern`` and drop any words left empty."""
        vocabulary = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), pattern, ""
        )
        return self._replace(vocabulary=vocabulary)._without_empty()

    def _without_empty(self) -> Self:
        non_empty = pc.binary_length(self.vocabulary).to_numpy() > 0
        if non_empty.all():
            return self
        keep_mask = non_empty.take(self.codes)
        return self._replace(
            codes=self.codes[keep_mask], offsets=to_offsets(keep_mask)[self.offsets]
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each token, in text order."""
        return self.vocabulary_hashes().take(self.codes)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )

    def shingles(self, size: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's distinct ``size``-word shingles, as one column of codes per position, and their offsets.

        A shorter text yields one shingle, padded with an out-of-vocabulary code. A text without words yields none.
        """
        lengths = np.diff(self.offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        pad_positions = np.repeat(self.offsets[1:], size - 1)
        padded = np.insert(self.codes, pad_positions, len(self.vocabulary))
        starts = concat_ranges(
            self.offsets[:-1] + np.arange(len(lengths)) * (size - 1), counts
        )
        text_ids = parent_indices(to_offsets(counts))
        keys = row_keys(
            [text_ids, *(padded[starts + position] for position in range(size))]
        )
        unique_idx = np.unique(keys, return_index=True)[1]
        starts, offsets = starts[unique_idx], to_offsets(
            np.bincount(text_ids[unique_idx], minlength=len(lengths))
        )
        return [padded[starts + position] for position in range(size)], offsets

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of :meth:`shingles` and their offsets."""
        columns, offsets = self.shingles(size)
        hashes = np.append(self.vocabulary_hashes(), np.uint64(0))
        return hash_rows(hashes.take(column) for column in columns), offsets
