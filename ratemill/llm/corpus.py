"""Readers for the corpus tables, and DataFrame helpers shared by all document operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.sources.files import StoragePath
from ratemill.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, plus a `text_hash` that distinguishes rows with the same id."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct alongside `doc_id` and `text_hash` to avoid column name collisions in joins."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "xxhash64(text) AS text_hash",
        "struct(*) AS doc",
    )


def unwrap_documents(
    wrapped_df: DataFrame, text: Column, **extra_columns: Column
) -> DataFrame:
    """Reverse `wrap_documents`, replacing the text and adding or overwriting any `extra_columns`.

    Null text stays null. If there is an `n_chars` column, it is recomputed for rows whose text changed.
    """
    doc = F.col("doc").withField("text", F.when(F.col("doc.text").isNotNull(), text))
    doc_schema = wrapped_df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length(text).cast(doc_schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars",
            F.when(F.col("doc.text") != text, length).otherwise(F.col("doc.n_chars")),
        )
    for name, column in extra_columns.items():
        doc = doc.withField(name, column)
    return wrapped_df.select(doc.alias("doc")).select("doc.*")


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and delete its upstream shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, computing and writing it first if it does not exist.

    The table is written to a staging path and renamed only once complete. Intermediate tables and shuffle files are
    cleaned up as soon as the write finishes.
    """
    table_path = StoragePath(spark, path)
    if not table_path.exists():
        staging_path = StoragePath(
            spark, f"{table_path.path}.unfinished-{uuid.uuid4().hex[:12]}"
        )
        with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
            compute().write.parquet(staging_path.path)
        staging_path.rename_to(table_path)
    return spark.read.parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
