"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

The data directory contains documents.parquet and labels.parquet. Each stage processes the full output of the previous
one and is materialized as Parquet before the next stage reads it. All stages but the last preserve their input columns.

The command runs `prepare`, which persists each stage's output and the token ids, and can resume after an interruption.
`run` writes no permanent output and only returns the sequence position assigned to each chunk.
"""

from __future__ import annotations

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ratemill.llm.corpus import (
    read_documents,
    read_labels,
    materialize_and_free_shuffle,
    read_or_compute,
)
from ratemill.llm.jaccard_join import JaccardJoin
from ratemill.llm.line_dedup import drop_common_lines
from ratemill.llm.packing import chunk_documents, pack_documents, pack_chunks
from ratemill.llm.secret_scan import identifier_words, redact_secrets
from ratemill.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from ratemill.llm.vocabularies import WORD_BPE_FILE, read_vocabulary
from ratemill.session import build_session
from ratemill.sources.files import StoragePath


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags.

    Rows are classified on their text only. Rows with null text are kept.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_labels(spark, data_dir).filter(~is_held_out()))
    )


def without_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long lines that occur in five or more documents. Rows are kept even if all their lines are removed."""
    return drop_common_lines(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Rows with no words or no id pass through unchanged."""
    return JaccardJoin().keep_one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. All rows are kept, and null text stays null."""
    return redact_secrets(docs, identifier_words(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Chunk the documents and assign each chunk a sequence position. Null or empty text yields only the end token."""
    return pack_chunks(chunk_documents(docs, read_vocabulary(WORD_BPE_FILE)))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_common_lines),
    ("jaccard_join", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the packed chunks. Empty input gives an empty result."""
    df = read_documents(spark, data_dir)
    for _, stage in STAGES:
        df = materialize_and_free_shuffle(stage(spark, df, data_dir))
    return df


def prepare(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the training `sequences` table for `data_dir` and return a `report` of each stage's output size.

    Each stage's output is written to a table named after the stage. `secret_scan` is the clean corpus; earlier tables
    still contain secrets. An interrupted job resumes from the first missing table. An output directory is tied to a
    single data directory, whose tables must not change between runs.
    """
    origin_file = StoragePath(spark, output_dir) / "_origin"
    if not origin_file.exists():
        origin_file.create_text(data_dir)
    if origin_file.read_text() != data_dir:
        raise ValueError(f"{output_dir} holds the results of {origin_file.read_text()}")

    docs = read_documents(spark, data_dir)
    stats = [_table_size_stats(0, "input", docs, "octet_length(text)", "bytes")]
    for name, stage in STAGES[:-1]:
        docs = read_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, data_dir)
        )
        stats.append(
            _table_size_stats(len(stats), name, docs, "octet_length(text)", "bytes")
        )
    sequences = read_or_compute(
        spark,
        f"{output_dir}/sequences",
        lambda: pack_documents(docs, read_vocabulary(WORD_BPE_FILE)),
    )
    stats.append(
        _table_size_stats(len(stats), "sequences", sequences, "size(ids)", "tokens")
    )
    return read_or_compute(
        spark, f"{output_dir}/report", lambda: reduce(DataFrame.union, stats)
    ).orderBy("step")


def _table_size_stats(
    step: int, table_name: str, df: DataFrame, size_expr: str, unit: str
) -> DataFrame:
    agg_exprs = ["count(*) AS row_count", f"ifnull(sum({size_expr}), 0) AS size"]
    return df.selectExpr(
        f"{step} AS step",
        f"'{table_name}' AS table_name",
        *agg_exprs,
        f"'{unit}' AS unit",
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=prepare.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    prepare(build_session(), arguments.data_dir, arguments.output_dir).show()
