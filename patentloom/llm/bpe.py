"""Byte-level BPE encoding and decoding. The encoder traverses a trie of distinct words.

Every prefix of a valid encoding is the encoding of its own bytes, and a token sequence is valid if and only if each
adjacent pair is unchanged when re-encoded in isolation. The only state needed for a prefix is therefore its last token,
which can be derived from shorter prefixes (Berglund and van der Merwe, 2023). Words with a common prefix reuse this
state.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    distinct,
    from_binary,
    run_offsets,
    to_binary,
    to_lists,
    to_offsets,
)
from patentloom.llm.frames import (
    at_least,
    limit_arrow_batch_size,
    map_batches,
    select_texts,
)
from patentloom.storage.files import read_text

_TRIE_BYTES = 8 << 20
_DECODE_BATCH_ROWS = 256
_PAIR_CACHE_SIZE = 1 << 17
_WORD_CACHE_SIZE = 600_000
# Unicode whitespace characters and the final bytes of their UTF-8 encodings.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))
_WHITESPACE_LAST_BYTES = sorted({space.encode()[-1] for space in _WHITESPACE_CHARS})
# Byte-level pre-tokenization regex. L, N and S are placeholders for letters, numbers and whitespace.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to their own code point in tokenizer files. The rest map to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _build_word_pattern() -> str:
    code_points = np.r_[0:0xD800, 0xE000:0x40000]
    characters = pa.array(list(map(chr, code_points.tolist())))

    def build_char_class(predicate: Callable[[pa.Array], pa.Array]) -> str:
        members = code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        runs = run_offsets(members - np.arange(len(members)))
        return "".join(
            f"{chr(low)}-{chr(high)}"
            for low, high in zip(members[runs[:-1]], members[runs[1:] - 1])
        )

    return _WORD_PATTERN.format(
        L=build_char_class(pc.utf8_is_alpha),
        N=build_char_class(pc.utf8_is_numeric),
        S=_WHITESPACE_CHARS,
    )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
        or any(
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class BpeVocabulary(NamedTuple):
    """A byte-level BPE vocabulary.

    ``ranks`` maps each token pair to its merge rank, and ``origins`` maps each token to the ``(rank, left, right)`` of
    the merge that produced it. ``prefixes`` maps every token prefix to its token ID, or -1 if the prefix is not itself
    a token. ``spellings`` holds each token's bytes, indexed by ID.
    """

    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    prefixes: dict[bytes, int]
    spellings: list[bytes]
    specials: dict[str, int]
    word_pattern: str

    @classmethod
    def parse(cls, tokenizer_json: str) -> Self:
        """Parse a vocabulary from the ``tokenizers`` library's JSON format."""
        config = json.loads(tokenizer_json)
        _require_byte_level(config)
        ids = config["model"]["vocab"]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        char_to_byte = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))
        bytes_by_id = {
            token: name.translate(char_to_byte).encode("latin-1")
            for name, token in ids.items()
            if name not in specials
        }
        base_tokens = {
            raw_bytes: token
            for token, raw_bytes in bytes_by_id.items()
            if len(raw_bytes) == 1
        }
        if len(base_tokens) != 256:
            raise ValueError("The vocabulary lacks some single bytes.")
        bytes_by_id |= {token: name.encode() for name, token in specials.items()}
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        origins = {token: (-1, token, token) for token in base_tokens.values()}
        vocab = cls(
            {}, origins, base_tokens, token_bytes, specials, _build_word_pattern()
        )
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            vocab._add(rank, ids[left], ids[right], ids[left + right])
        return vocab

    def _add(self, rank: int, left: int, right: int, token: int) -> None:
        """Register a merge, unless earlier merges prevent its two tokens from ever being adjacent."""
        if (
            left in self.origins
            and right in self.origins
            and self.stay_apart(left, right)
        ):
            self.ranks[left, right], self.origins[token] = rank, (rank, left, right)
            raw_bytes = self.spellings[token]
            for length in range(2, len(raw_bytes)):
                self.prefixes.setdefault(raw_bytes[:length], -1)
            self.prefixes[raw_bytes] = token

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens' bytes re-encode to the same pair, with no merge across their boundary."""
        rank_limit = len(self.spellings)
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False

    def encode_words(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[bytes, tuple[int, ...]]]:
        """Encode distinct words, yielding ``(word, token_ids)`` in sorted order.

        Iterating in sorted order is a depth-first traversal of the words' trie. Two stacks track the path from the
        root, storing at each depth the last token and the length of the longest suffix that is a token prefix.
        """
        is_valid_pair = lru_cache(_PAIR_CACHE_SIZE)(self.stay_apart)
        lookup = self.prefixes.get
        token_bytes = self.spellings
        path, last_tokens, suffix_lengths = b"", [-1], [0]
        for word in sorted(words):
            depth = min(len(path), len(word))
            while word[:depth] != path[:depth]:
                depth -= 1
            del last_tokens[depth + 1 :], suffix_lengths[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                start = end - suffix_lengths[-1] - 1
                while (token := lookup(word[start:end])) is None:
                    start += 1
                suffix_lengths.append(end - start)
                while token < 0 or (
                    start and not is_valid_pair(last_tokens[start], token)
                ):
                    start += 1
                    token = lookup(word[start:end], -1)
                last_tokens.append(token)
            path, end, tokens = word, len(word), []
            while end:
                tokens.append(token := last_tokens[end])
                end -= len(token_bytes[token])
            yield word, tuple(tokens[::-1])


def _split_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded fragments and return them with per-text offsets.

    Splits occur only before a space that follows a non-whitespace character, which is always a word boundary.
    """
    data, offsets = from_binary(texts)
    before_space = np.flatnonzero(data[1:] == ord(" "))
    splits = distinct(
        np.concatenate(
            [
                offsets,
                before_space[~np.isin(data[before_space], _WHITESPACE_LAST_BYTES)] + 1,
            ]
        )
    )
    return to_binary(data, splits).dictionary_encode(), np.searchsorted(splits, offsets)


def _words(vocab: BpeVocabulary, fragments: pa.Array) -> pa.ListArray:
    """Pre-tokenize each fragment into words and special tokens."""
    find_words = re.compile(vocab.word_pattern).findall
    special_re = re.compile(
        "({})".format(
            "|".join(map(re.escape, sorted(vocab.specials, reverse=True))) or "(?!)"
        )
    )

    def pre_tokenize(raw_bytes: bytes) -> list[str]:
        fragment = raw_bytes.decode(errors="replace")
        if not special_re.search(fragment):
            return find_words(fragment)
        parts = special_re.split(fragment)
        return [
            word
            for part in parts
            for word in ([part] if part in vocab.specials else find_words(part))
        ]

    return _to_arrow_lists(
        map(pre_tokenize, fragments.to_numpy(zero_copy_only=False)), pa.binary()
    )


def _to_arrow_lists(lists: Iterator[Sequence], value_type: pa.DataType) -> pa.ListArray:
    """Convert Python lists to an Arrow list array in chunks to limit the number of Python objects in memory."""
    chunks = iter(lambda: list(islice(lists, 4096)), [])
    list_type = pa.list_(value_type)
    return pa.chunked_array(
        (pa.array(chunk, list_type) for chunk in chunks), list_type
    ).combine_chunks()


def _encode_words(vocab: BpeVocabulary, words: pa.BinaryArray) -> pa.ListArray:
    """Encode distinct words and return their token IDs in input order."""
    specials = {name.encode(): (token,) for name, token in vocab.specials.items()}
    encoded = vocab.encode_words(words.to_numpy(zero_copy_only=False))
    tokens = _to_arrow_lists(
        (specials.get(word, ids) for word, ids in encoded), pa.int32()
    )
    return tokens.take(pc.rank(words).to_numpy() - 1)


class WordTokenCache:
    """Per-task cache of token IDs for recently seen words, so each batch only encodes cache misses.

    ``words`` holds every word from the latest batch, plus older entries up to a total of ``capacity``.
    """

    def __init__(self, capacity: int = _WORD_CACHE_SIZE):
        self._capacity = capacity
        self.words = pa.array([], pa.binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, vocab: BpeVocabulary, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs for a batch's distinct words and update the cache."""
        batch_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        tokens = pa.concat_arrays(
            [self._tokens, _encode_words(vocab, words.take(misses))]
        )
        retained = np.flatnonzero(batch_indices < 0)[
            : max(0, self._capacity - len(words))
        ]
        self.words = pa.concat_arrays([words, self.words.take(retained)])
        self._tokens = tokens.take(np.concatenate([cache_indices, retained]))
        return self._tokens[: len(words)]


def _gather_tokens(
    tokens: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the token lists at ``indices`` and concatenate them within each group defined by ``offsets``."""
    gathered = tokens.take(indices)
    return to_lists(gathered.values, gathered.offsets.to_numpy()[offsets])


def _decode(token_bytes: pa.BinaryArray, token_lists: pa.ListArray) -> pa.StringArray:
    ids = token_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    offsets = to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        to_lists(token_bytes.take(valid_ids).fill_null(b""), offsets), b""
    )
    return pa.array(
        [text.as_py().decode(errors="replace").encode() for text in texts], pa.string()
    )


def _encode(
    shared: Broadcast, recent: WordTokenCache, decoded: bool, batch: pa.RecordBatch
) -> list:
    vocab = BpeVocabulary(*shared.value)
    # Reduce peak memory by releasing Arrow's unused buffers from the previous batch before allocating Python objects.
    pa.default_memory_pool().release_unused()
    fragments, offsets = _split_fragments(batch["text"])
    word_lists = _words(vocab, fragments.dictionary)
    words = word_lists.flatten().dictionary_encode()
    tokens = recent.encode(vocab, words.dictionary)
    tokens = _gather_tokens(
        _gather_tokens(tokens, words.indices, word_lists.offsets.to_numpy()),
        fragments.indices,
        offsets,
    )
    columns = [batch["doc_id"], tokens.value_lengths(), tokens]
    if decoded:
        token_bytes = pa.array(vocab.spellings, pa.binary())
        chunks = (
            tokens.slice(start, _DECODE_BATCH_ROWS)
            for start in range(0, len(tokens), _DECODE_BATCH_ROWS)
        )
        columns.append(
            pa.concat_arrays([_decode(token_bytes, chunk) for chunk in chunks])
        )
    return columns


class Tokenizer:
    """BPE tokenizer that matches the ``tokenizers`` library for the same JSON file, without adding special tokens."""

    def __init__(self, spark: SparkSession, path: str):
        limit_arrow_batch_size(spark)
        vocab = BpeVocabulary.parse(read_text(spark, path))
        self._merges = spark.sparkContext.broadcast(tuple(vocab))
        self._spellings = spark.sparkContext.broadcast(
            pa.array(vocab.spellings, pa.binary())
        )

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Tokenize each row and return ``doc_id, n_tokens, token_ids``, without a shuffle.

        Null or empty text produces no tokens. Special tokens that appear in the text are mapped to their IDs. If
        ``decoded`` is true, a ``decoded`` column is appended. It is equivalent to calling :meth:`decode` on the IDs,
        but avoids a second Python worker per task.
        """
        schema = "doc_id long, n_tokens long, token_ids array<int>" + (
            ", decoded string" if decoded else ""
        )
        encode_fn = partial(_encode, self._merges, WordTokenCache(), decoded)
        return map_batches(
            select_texts(docs), encode_fn, schema, partial(at_least, _TRIE_BYTES)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ID arrays to text, skipping null or unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        token_bytes = self._spellings

        @F.arrow_udf("string")
        def decoded(token_lists: pa.Array) -> pa.Array:
            return _decode(token_bytes.value, token_lists)

        return decoded(token_ids)
