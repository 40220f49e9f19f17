"""Training corpus pipeline: language identification, deduplication, decontamination, pseudonymisation, tokenisation.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last preserve
the input columns, regardless of their names. Empty input produces empty output, and nulls in columns that a stage does
not read pass through. Each document is processed in full by a single worker, which needs memory of a few tens of times
the document's size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.decontamination import drop_contaminated
from patentloom.llm.frames import Stored
from patentloom.llm.language_id import fit_language_tagger
from patentloom.llm.near_duplicates import drop_near_duplicates
from patentloom.llm.queries import (
    build_name_lexicon,
    load_tokenizer,
    read_table,
    get_surrogate_key,
)
from patentloom.llm.surrogates import pseudonymise


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single corpus language accounts for at least half of the words.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a document from training.
    """
    return fit_language_tagger(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near-duplicates (80% similarity on five-word shingles).

    Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with an item of the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogates, and recompute ``n_chars`` if present.

    No rows are dropped. Null and empty texts are unchanged.
    """
    pseudonymised_df = pseudonymise(
        docs, get_surrogate_key(spark), build_name_lexicon(spark, sf_dir, docs)
    )
    return (
        pseudonymised_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else pseudonymised_df
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` and a checksum of the decoded text for each row.

    Null and empty texts produce no tokens.
    """
    encoded_df = load_tokenizer(spark).encode(docs, decoded=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = Stored(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
