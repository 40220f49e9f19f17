import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from patentloom.llm import queries
from patentloom.llm.bpe import BpeVocabulary, WordTokenCache
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(tokenizer_json) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def merges(tokenizer_json) -> BpeVocabulary:
    return BpeVocabulary.parse(tokenizer_json)


@given(
    st.sets(
        st.text("aetnsé漢", min_size=1)
        | st.text("-=.*", min_size=1, max_size=200)
        | st.text("01", min_size=1)
    )
)
def test_encode_words_matches_reference_tokenizer(merges, library, words):
    expected = {word.encode(): tuple(library.encode(word).ids) for word in words}
    assert dict(merges.encode_words(expected)) == expected


@given(
    st.lists(st.lists(st.text("aet", min_size=1, max_size=3), unique=True)),
    st.integers(0, 12),
)
def test_word_cache_preserves_tokens_and_stays_bounded(
    merges, library, batches, capacity
):
    cache = WordTokenCache(capacity)
    for words in batches:
        token_ids = cache.encode(merges, pa.array(words, pa.binary()))
        assert token_ids.to_pylist() == [library.encode(word).ids for word in words]
        assert len(cache.words) <= max(capacity, len(words))


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark, library):
    rng = np.random.default_rng(0)
    fragments = [
        "a",
        "the",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "à",
        "\u2003",
        "\x1c",
        "\x85",
    ]
    fragments += ["'s", "'", "1", "!", "😀", "<|endoftext|>", "<|"]
    random_texts = ["".join(rng.choice(fragments, 12)) for _ in range(3000)]
    unicode_text = " ".join(
        f"a{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    )
    texts = [
        None,
        "",
        "\0",
        "a" * 100_000,
        " " * 5000,
        generate_text(0, 50_000),
        unicode_text,
        *random_texts,
    ]
    rows = [*enumerate(texts), (1, ""), (None, "no id")]
    tokenizer = queries.load_tokenizer(spark)
    result_df = tokenizer.encode(create_documents_df(spark, rows)).withColumn(
        "text", tokenizer.decode("token_ids")
    )
    encodings = library.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (doc_id, len(enc), enc.ids, text or "")
        for (doc_id, text), enc in zip(rows, encodings, strict=True)
    ]
    assert [row[0] for row in to_multiset(expected) - to_multiset(result_df)] == []


def test_decode_handles_invalid_token_ids(spark, library):
    id_lists = [[158], [64, 158, 222, 65], [64, None, -1, 99_999], [], None]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [
        text
        for (text,) in df.select(queries.load_tokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == [
        library.decode(id_lists[0]),
        library.decode(id_lists[1]),
        "a",
        "",
        "",
    ]


def test_token_digests_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library
):
    def compute_checksums(text: str) -> tuple:
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        (doc_id, *compute_checksums(text)) for doc_id, text in sample_texts.items()
    )


def test_rejects_unsupported_tokenizer(tokenizer_json):
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.parse(
            json.dumps(json.loads(tokenizer_json) | {"normalizer": {"type": "NFC"}})
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text_produces_no_tokens(spark, rows):
    assert to_multiset(
        queries.load_tokenizer(spark).encode(create_documents_df(spark, rows))
    ) == to_multiset((1, 0, []) for _ in rows)
