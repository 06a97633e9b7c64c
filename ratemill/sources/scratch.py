"""Materialize intermediate results to shared scratch storage, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratemill.sources.files import StoragePath

_current_scratch_dir: ContextVar[StoragePath | None] = ContextVar(
    "enclosing_folder", default=None
)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts as long as the application or the `scratch_scope`."""
    scope_dir = _current_scratch_dir.get()
    if scope_dir:
        return scope_dir.new_folder(prefix).path
    return _get_scratch_root(spark).folder_until_exit(f"ratemill-{prefix}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the `with` block on exit, so they don't accumulate in streaming jobs."""
    with _get_scratch_root(spark).folder_for_a_while("ratemill-scope") as scope_dir:
        token = _current_scratch_dir.set(scope_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics for broadcast decisions.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return a small aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    return materialize_with_metric(df, F.count(F.lit(1)))


def _get_scratch_root(spark: SparkSession) -> StoragePath:
    """Return the checkpoint directory, falling back to the SQL warehouse directory, which executors must also share."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return StoragePath(
        spark, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    )
