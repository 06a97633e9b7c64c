"""Queries that run each operator with production settings on a full table and report counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.byte_bpe import decode_documents, encode_documents
from ratemill.llm.corpus import read_documents, read_embeddings, read_labels
from ratemill.llm.jaccard_join import JaccardJoin
from ratemill.llm.line_dedup import dedup_lines
from ratemill.llm.multi_index import find_nearest_neighbours
from ratemill.llm.packing import chunk_documents, pack_chunks
from ratemill.llm.quality_rules import score_quality, build_language_profiles
from ratemill.llm.substring_dedup import remove_repeats
from ratemill.llm.token_counts import count_tokens, load_piece_log_probabilities
from ratemill.llm.toxicity import (
    DEFAULT_SCORE_THRESHOLD,
    fit_toxicity,
    is_held_out,
    score_toxicity,
)
from ratemill.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    WORD_BPE_FILE,
    read_vocabulary,
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of frequent lines dropped, and SHA-256 of the remaining text."""
    deduped_df = dedup_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    ranks = read_vocabulary(BYTE_BPE_FILE)
    return decode_documents(
        encode_documents(_read_texts(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words removed as duplicates, and SHA-256 of the remaining text."""
    deduped_df = remove_repeats(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    docs = _read_texts(spark, data_dir)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, data_dir).filter(~is_held_out()))
    )
    predicted = (F.col("score") >= DEFAULT_SCORE_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all vectors, of each vector whose id is divisible by 50."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its group's first document at 0.8 similarity."""
    return JaccardJoin().groups(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a packed sequence of at most 4096 tokens."""
    return pack_chunks(
        chunk_documents(_read_texts(spark, data_dir), read_vocabulary(WORD_BPE_FILE))
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count, with its language, source and byte size for token budgeting."""
    token_counts_df = count_tokens(
        read_documents(spark, data_dir),
        load_piece_log_probabilities(read_vocabulary(SENTENCEPIECE_FILE)),
    )
    return token_counts_df.selectExpr(
        "doc_id",
        "n_tokens",
        "lang",
        "source",
        "bigint(ifnull(octet_length(text), 0)) AS n_bytes",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    profiles = build_language_profiles(read_documents(spark, data_dir))
    return score_quality(_read_texts(spark, data_dir), profiles).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
