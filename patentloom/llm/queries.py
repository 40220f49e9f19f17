"""Queries that apply each operator to a full table in a corpus folder.

The folder holds the Parquet tables ``documents`` (``doc_id, text, lang``), ``labels`` (``doc_id, quality``),
``benchmark`` (``item_id, text``), ``embeddings`` (``vec_id, embedding``), ``pages`` (``page_id, url, html``) and
``conversations`` (``conv_id, turn, role, text``). Jobs that train a model select a holdout set by a checksum of the
document id, and flag those rows as ``held_out`` so that accuracy can be measured.
"""

import hashlib
import logging
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.llm.archive_reader import WebArchive, resolve_revisits
from patentloom.llm.archive_writer import write_packages
from patentloom.llm.arrays import from_lists
from patentloom.llm.bpe import Tokenizer
from patentloom.llm.clustering import KMeansModel, compute_inertia
from patentloom.llm.decontamination import OverlapConfig, flag_contaminated
from patentloom.llm.frames import Stored, digest, select_texts
from patentloom.llm.language_id import fit_language_tagger
from patentloom.llm.language_model import LanguageModel
from patentloom.llm.near_duplicates import find_near_duplicates
from patentloom.llm.person_names import Lexicon, fit_lexicon
from patentloom.llm.prefix_trie import PrefixTrie, with_ending_digests
from patentloom.llm.quality import rank_quality
from patentloom.llm.repeats import remove_repeats
from patentloom.llm.sharding import assign_shards
from patentloom.llm.surrogates import replace_entities
from patentloom.llm.vectors import find_similar_vectors
from patentloom.operators.joins import broadcast_if_small, skew_join
from patentloom.storage.files import exists, join
from patentloom.storage.scratch import create_scratch_folder

SURROGATE_KEY_SETTING = "spark.patentloom.surrogate.secret"
DEMO_SURROGATE_KEY = b"public trial key"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is a multiple of ``n_folds``. Null ids are also held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """The tokenizer at ``path``, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise SourceError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json."
        )
    return Tokenizer(
        spark, path or join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from a session config setting that Spark redacts in its logs.

    If it is unset, fall back to a public demo key, with which anyone can confirm a guess at a replaced value.
    """
    if key := spark.conf.get(SURROGATE_KEY_SETTING, ""):
        return key.encode()
    log.warning(
        "%s is not set: surrogates use the public trial key and must not be published.",
        SURROGATE_KEY_SETTING,
    )
    return DEMO_SURROGATE_KEY


def build_name_lexicon(spark: SparkSession, folder: str, docs: DataFrame) -> Lexicon:
    """Build a lexicon from the documents, adding inventor names if the folder has a ``raw_inventors`` table."""
    if not exists(spark, join(folder, "raw_inventors.parquet")):
        return fit_lexicon(docs)
    inventors = read_table(spark, folder, "raw_inventors")
    return fit_lexicon(
        docs,
        inventors.select("disambig_inventor_name_first", "disambig_inventor_name_last"),
    )


def quality_scores(
    spark: SparkSession,
    folder: str,
    min_score: float = 0.3,
    drop_quantile: float = 0.15,
) -> DataFrame:
    """Return each document's probability of being good quality, with flags for the score and quantile thresholds."""
    labels = read_table(spark, folder, "labels").filter(~held_out(5))
    ranked = rank_quality(read_table(spark, folder, "documents"), labels, drop_quantile)
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    above_quantile = F.col("kept").alias("above_quantile")
    return ranked.select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        predicted,
        "strength",
        above_quantile,
    )


def texts_without_repeats(
    spark: SparkSession, folder: str, min_words: int = 50
) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence."""
    return remove_repeats(read_table(spark, folder, "documents"), min_words)


def embedding_groups(
    spark: SparkSession, folder: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-neighbour count and near-duplicate group."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"), threshold)


def language_model_scores(
    spark: SparkSession, folder: str, order: int = 3
) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on 90% of the corpus."""
    model = LanguageModel(read_table(spark, folder, "documents"), ~held_out(10), order)
    scores = model.score()
    model.release()
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, min_words: int = 8
) -> DataFrame:
    """Flag and measure each document's benchmark overlap. Items under ``min_words`` words are counted separately."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark, OverlapConfig(min_words=min_words))


def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = from_lists(lists)
    little_endian = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(little_endian[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        "string",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and of the decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_file)
    return tokenizer.encode(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size.

    A document's size is its UTF-8 length plus one separator byte; null text counts as empty. Shards are rebalanced
    from scratch when the shard count changes, so ``grown_shard`` is always null.
    """
    text = F.coalesce("text", F.lit(""))
    doc_sizes = select_texts(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        digest(text).alias("digest"),
    )
    return assign_shards(
        doc_sizes, shards, F.col("digest"), F.col("size"), F.col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group, based on word shingles (bigrams by default)."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's dominant language and the fraction of its words in that language."""
    docs = read_table(spark, folder, "documents")
    predictions = fit_language_tagger(docs.filter(~held_out(5))).identify(docs)
    return predictions.select(
        "doc_id",
        held_out(5).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogates keyed by :func:`get_surrogate_key`."""
    docs = read_table(spark, folder, "documents")
    return replace_entities(
        docs, get_surrogate_key(spark), build_name_lexicon(spark, folder, docs)
    )


def archived_pages(
    spark: SparkSession,
    folder: str,
    archive_folder: str | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write the pages as web archive packages, read them back, and return each page's record and full-payload metadata.

    ``archive_folder`` defaults to a scratch folder. Any packages already in the folder are read as well.
    """
    archive_folder = archive_folder or create_scratch_folder(spark, "archives").path
    write_packages(
        read_table(spark, folder, "pages"), archive_folder, min_revisit_bytes
    )
    records = WebArchive(spark, archive_folder).records()
    resolved = resolve_revisits(
        records, payload_bytes=F.length("payload"), payload_digest=F.sha1("payload")
    )
    page_id, size, refers_to = (
        F.col(name).try_cast("long")
        for name in ("page_id", "payload_bytes", "refers_to")
    )
    return resolved.select(page_id, size, "payload_digest", "record_type", refers_to)


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix with the bytes saved by computing it and its descendants only once."""
    return with_ending_digests(PrefixTrie(read_table(spark, folder, "conversations")))


def embedding_clusters(
    spark: SparkSession,
    folder: str,
    clusters: int = 40,
    dimensions: int = 64,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """Return each valid embedding's cluster, squared distance, cluster and total inertia, and centroid checksum."""
    model = KMeansModel(
        read_table(spark, folder, "embeddings"), clusters, dimensions, rounds, seed=seed
    )
    assignments = Stored(model.assign()).rows
    model.release()
    checksum = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    cluster_stats = compute_inertia(assignments).join(
        model.centroid_table().select("cluster", checksum), "cluster"
    )
    return skew_join(
        assignments, broadcast_if_small(cluster_stats, clusters), "cluster"
    ).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
