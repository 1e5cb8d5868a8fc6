"""Queries that apply the LLM operators to a source's tables with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.attention import AttentionModel
from skyledger.llm.decontamination import with_contamination
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.language_model import score_texts, train_language_model
from skyledger.llm.line_dedup import deduplicate_chunks
from skyledger.llm.mixing import plan_mix
from skyledger.llm.near_duplicates import find_duplicate_groups
from skyledger.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    with_quality_score,
)
from skyledger.llm.token_counts import (
    max_prefix_length,
    total_tokens,
    with_prefix_counts,
)
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.top_k import quantize, top_inner_products
from skyledger.scratch import scratch_path
from skyledger.sources.tables import Source, read_table, read_tables

QUALITY_TEST_FOLD = (2, 4)
LANGUAGE_TEST_FOLD = (1, 5)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def fit_quality_model_with_holdout(
    docs: DataFrame, labels: DataFrame
) -> AttentionModel:
    """Fit the quality classifier, excluding the labels in the test fold."""
    return fit_quality_model(docs, labels.where(~in_fold(*QUALITY_TEST_FOLD)))


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    docs, labels = read_tables(spark, source, "documents", "labels")
    return with_quality_score(
        docs, fit_quality_model_with_holdout(docs, labels)
    ).select(
        "doc_id",
        in_fold(*QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page's main article ``text`` and its length in code points."""
    extracted = extract_main_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's count of words overlapping benchmark text, and a digest of the matched item ids."""
    return with_contamination(
        *read_tables(spark, source, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, source: Source, limit: int = 1024) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds ``limit``, and how many code points fit."""
    return with_prefix_counts(read_table(spark, source, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens().cast("long").alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        max_prefix_length(limit).cast("long").alias("chars_within_limit"),
    )


def token_file_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, token count and checksum."""
    return write_and_digest_tokens(
        read_table(spark, source, "documents"), scratch_path(spark, "tokens")
    )


def write_and_digest_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write token files to the new directory ``path``, then read back ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_files(docs, path)
    stored = read_token_files(docs.sparkSession, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest id, and the ``kept`` flag."""
    return find_duplicate_groups(read_table(spark, source, "documents"))


def nearest_vectors(
    spark: SparkSession, source: Source, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each embedding whose id is a multiple of ``query_step``.

    Components are quantized to integer units of 1/64, rounding down, so that scores and ties are exact.
    """
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.where(F.col("vec_id") % query_step == 0), vectors, k
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability under a model fitted on the training folds and a unigram baseline."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Remove line chunks seen earlier in the corpus from each ``text``, and count the lines and characters removed."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", F.length("text").alias("n_chars")
    )
    n_chars_removed = F.coalesce(F.col("n_chars") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    return deduplicate_chunks(docs).select(
        "doc_id", "n_lines_removed", n_chars_removed.alias("n_chars_removed"), "text"
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the words sampled per document (``taken``) and source targets, with source weights cycling 5, 2, 1."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(read_table(spark, source, "documents")).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )
