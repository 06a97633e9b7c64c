"""Batch and streaming readers for named input sources.

A data directory stores each source as `<name>.parquet` or `<name>.json` (JSON Lines). Either may be a single file or a
directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemill.sources.files import StoragePath
from ratemill.sources.schemas import SOURCE_SCHEMAS

BYTES_PER_BATCH = 256 * 2**30

# Reader options for each supported format, in lookup order. Malformed JSON records fail the read.
_FORMAT_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema."""
    fmt, location = _locate_source(spark, data_dir, name)
    return spark.read.load(
        location.path, fmt, SOURCE_SCHEMAS[name], **_FORMAT_OPTIONS[fmt]
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read a source and repartition it across all cores, for work whose per-row cost far outweighs the shuffle."""
    return read_source(spark, data_dir, name).repartition(
        spark.sparkContext.defaultParallelism, partition_key
    )


def stream_source(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a source as a file stream, processing any backlog in micro-batches of bounded size."""
    fmt, location = _locate_source(spark, data_dir, name)
    # A file stream requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    path = location.path if location.is_folder() else f"{data_dir}/{{{name}}}.{fmt}"
    return spark.readStream.load(
        path,
        fmt,
        SOURCE_SCHEMAS[name],
        **_FORMAT_OPTIONS[fmt],
        maxBytesPerTrigger=batch_bytes,
    )


def _locate_source(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, StoragePath]:
    for fmt in _FORMAT_OPTIONS:
        location = StoragePath(spark, f"{data_dir}/{name}.{fmt}")
        if location.exists():
            return fmt, location
    raise FileNotFoundError(
        f"{data_dir} holds none of {', '.join(f'{name}.{fmt}' for fmt in _FORMAT_OPTIONS)}"
    )
