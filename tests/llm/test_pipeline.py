import hashlib

import pytest

import corpus_pipeline
from patentloom.llm import queries
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["xa", "xb"] * 8)
    ]
    # The email address is synthetic test data.
    pii_row = (20, f"{generate_text(20, 60)} jo@example.org", None)
    edge_case_rows = [
        pii_row,
        (None, generate_text(21, 60), "xa"),
        (22, generate_text(22, 40_000), "xa"),
    ]
    invalid_rows = [(30, None, None), (31, "", "xa"), (32, "1 2 3", "xb")]
    duplicate_rows = [
        clean_rows[0],
        (40, clean_rows[1][1], "xb"),
        (41, apply_random_edits(clean_rows[2][1], 0, 2), "xa"),
    ]
    contaminated_rows = [
        (
            50,
            f"{generate_text(50, 80)} {apply_random_edits(BENCHMARK_ITEM, 0, 2)}",
            "xa",
        )
    ]
    rows = [
        (*row, None, None)
        for row in clean_rows
        + edge_case_rows
        + invalid_rows
        + duplicate_rows
        + contaminated_rows
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        row_counts.append(docs_df.count())
    assert row_counts == [23, 20, 19, 19]

    assert docs_df.filter("n_chars = length(text)").count() == 19
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert [
        doc_id
        for doc_id, text, _ in clean_rows + edge_case_rows
        if texts[doc_id] != text
    ] == [20]
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    for row in tokens_df.withColumn(
        "text", queries.load_tokenizer(spark).decode("token_ids")
    ).collect():
        assert (row.text, row.decoded_sha256) == (
            texts.pop(row.doc_id),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
    assert not texts


def test_downstream_stages_handle_null_and_empty_texts(spark, folder):
    rows = [
        (1, None, None, None, None),
        (2, None, "xa", "s", None),
        (3, "", "xa", "s", 0),
        (4, "", None, None, 0),
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert to_multiset(stage(spark, docs_df, folder)) == to_multiset(docs_df)
    empty_digest = hashlib.sha256().hexdigest()
    assert to_multiset(corpus_pipeline.tokenise(spark, docs_df, folder)) == to_multiset(
        (row[0], 0, [], empty_digest) for row in rows
    )


def test_run_tokenizes_documents_that_pass_all_stages(spark, folder):
    texts = [
        generate_text(1, 100),
        generate_text(2, 100),
        generate_text(1, 100),
        None,
        f"{generate_text(3, 50)} {BENCHMARK_ITEM}",
    ]
    rows = [(doc_id, text, "xa", None, None) for doc_id, text in enumerate(texts)]
    create_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected = [
        (doc_id, hashlib.sha256(texts[doc_id].encode()).hexdigest())
        for doc_id in (0, 1)
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256")
    ) == to_multiset(expected)


def test_run_handles_empty_corpus(spark, folder):
    create_documents_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded_sha256"],
        0,
    )
