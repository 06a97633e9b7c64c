"""Parquet tables with Hive-style partitioning, readable by any tool from their path.

Writes are staged next to the table and then swapped in, so a job can be interrupted at any point and new rows can be
validated before they are published. A table supports one job at a time, and a DataFrame must be re-read once its
underlying rows have been replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.functions.dates import is_in_dates, period_start
from ratemill.sources.files import StoragePath
from ratemill.sources.publish import TableSwap, recover_swap

GRAINS = ("day", "month")

_BOOKMARK_PREFIX = "_bookmark-"
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
}

# With concurrent writers, a task keeps one file open per month partition, so use small buffers to limit memory.
_MAX_CONCURRENT_WRITERS = ("spark.sql.maxConcurrentOutputFileWriters", "48")
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size": str(2**18),
}


def collect_distinct_dates(df: DataFrame, column_name: str) -> list[date]:
    """Return a column's distinct dates, sorted. Safe to collect: the size depends on the date range, not row count."""
    return sorted(
        row[0]
        for row in df.select(F.col(column_name).cast("date"))
        .dropna()
        .distinct()
        .collect()
    )


def create_concurrent_writer_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config whose tasks write partitions concurrently instead of sorting their rows.

    A separate session is needed because changing this setting fails in-flight writes, and other jobs may be writing.
    """
    session = spark.newSession()
    session.conf.set(*_MAX_CONCURRENT_WRITERS)
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the day or month of a non-null column, such as `rate_date=` or `rate_month=`."""

    dated_by: str
    grain: str

    @property
    def column(self) -> str:
        """The name of the partition column, which may already be part of the table schema."""
        if self.dated_by == "rate_date":
            return "rate_date" if self.grain == "day" else "rate_month"
        return (
            "rate_month"
            if self.dated_by == "rate_month"
            else f"{self.dated_by}_{self.grain}"
        )

    def invariant(self) -> Column:
        """Return a predicate true for every row, which lets Spark prune partitions for a later single-date filter."""
        if self.column == self.dated_by:
            return F.lit(True)
        return F.col(self.column).eqNullSafe(period_start(self.dated_by, self.grain))

    def periods(self, dates: Collection[date]) -> list[date]:
        """Return the start dates of the partitions that contain `dates`."""
        return sorted(
            {day if self.grain == "day" else day.replace(day=1) for day in dates}
        )


@dataclass(frozen=True)
class StagedWrite:
    """A write that has been staged but not yet published."""

    table: Table
    swap: TableSwap
    outdated: list[StoragePath]
    moves: list[tuple[StoragePath, StoragePath]]

    @property
    def rows(self) -> DataFrame:
        """The staged rows."""
        return self.table.scan(self.swap.staged)

    def publish(self) -> DataFrame:
        """Publish the staged files and return their rows, read from the table location."""
        file_glob = f"*{{{','.join(self.swap.write_ids()) or 'none'}}}*"
        self.swap.publish(self.outdated, self.moves)
        return self.table.scan(self.swap.table, file_glob)


class Table:
    """A Parquet table, partitioned by the `grain` of the column `dated_by` if both are given.

    Rows are rebalanced by partition before writing, so that not every task writes a file to every partition. Set
    `regroup=False` to skip this shuffle when writes span only a few partitions. A table derived from a log tracks its
    offset in a `bookmark`, which is committed together with its rows. `varied` lists high-cardinality columns to write
    without dictionary encoding.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        dated_by: str | None = None,
        grain: str | None = None,
        ordered_by: Sequence[str] = (),
        regroup: bool = True,
        varied: Sequence[str] = (),
    ):
        if grain is not None and (grain not in GRAINS or not dated_by):
            raise ValueError(
                f"a table is partitioned by the day or month of a column, not the {grain} of {dated_by}"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._dated_by = dated_by
        self._wanted = Partitioning(dated_by, grain) if grain else None
        self._ordered_by = ordered_by
        self._regroup = regroup
        self._varied = varied
        self._folder = StoragePath(spark, path)

    def exists(self) -> bool:
        recover_swap(self._folder)
        return self._folder.exists()

    def required(self) -> Table:
        """Return this table, or raise if it does not exist, so a mistyped path is not mistaken for an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} has not been loaded or built yet")
        return self

    def bookmark(self) -> int:
        """Return the last published bookmark, or 0 if there is none."""
        return next(
            (
                int(name.removeprefix(_BOOKMARK_PREFIX))
                for name in self._entries()
                if name.startswith(_BOOKMARK_PREFIX)
            ),
            0,
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, or only the partitions that contain `dates`. A missing table reads as empty."""
        if dates is not None:
            return self._read(
                lambda partitioning: is_in_dates(
                    partitioning.column, partitioning.periods(dates)
                )
            )
        return self._read(Partitioning.invariant)

    def read_from(self, start: date) -> DataFrame:
        """Read the rows dated `start` or later."""
        pruned_df = self._read(
            lambda partitioning: F.expr(
                f"{partitioning.column} >= DATE '{partitioning.periods([start])[0]}'"
            )
        )
        return pruned_df.filter(f"{self._dated_by} >= DATE '{start}'")

    def dates_from(self, start: date) -> list[date]:
        """Return the start date of each existing partition that can contain rows dated `start` or later."""
        entries = self._entries()
        periods = [
            date.fromisoformat(name.partition("=")[2])
            for name in entries
            if "=" in name
        ]
        return [
            period
            for period in periods
            if period >= self._stored(entries).periods([start])[0]
        ]

    def draft(
        self,
        df: DataFrame,
        overwrite_dates: Collection[date] | None = None,
        bookmark: int = 0,
        scanned: bool = False,
    ) -> StagedWrite:
        """Stage an overwrite of the partitions that contain `overwrite_dates`, or of the whole table if it is None.

        The existing grain is kept until a full overwrite. An unpartitioned table is treated as a single partition.
        Set `scanned` when `df` is a direct file scan in a session from `create_concurrent_writer_session`, to write
        month partitions without a shuffle or sort.
        """
        entries = self._entries()
        swap = TableSwap(self._folder)
        table_dir = self._folder
        partitioning = self._stored(entries)
        if (
            overwrite_dates is None
            or not table_dir.exists()
            or (overwrite_dates and not partitioning)
        ):
            self._write(df, swap.staged, self._wanted, bookmark, scanned)
            return StagedWrite(
                self,
                swap,
                [table_dir] if table_dir.exists() else [],
                [(swap.staged, table_dir)],
            )

        bookmark_files = [name for name in entries if name.startswith(_BOOKMARK_PREFIX)]
        self._write(
            df, swap.staged, partitioning, 0 if bookmark_files else bookmark, scanned
        )
        overwritten = (
            {
                f"{partitioning.column}={period}"
                for period in partitioning.periods(overwrite_dates)
            }
            if overwrite_dates
            else set()
        )
        moves = [
            (table_dir / name, table_dir / f"{_BOOKMARK_PREFIX}{bookmark}")
            for name in bookmark_files
            if bookmark
        ]
        for name in swap.staged.names():
            is_partition_append = (
                name in entries and name not in overwritten and "=" in name
            )
            paths = (
                [f"{name}/{file}" for file in (swap.staged / name).names()]
                if is_partition_append
                else [name]
            )
            moves += [(swap.staged / path, table_dir / path) for path in paths]
        return StagedWrite(
            self,
            swap,
            [table_dir / name for name in entries if name in overwritten],
            moves,
        )

    def replace(
        self,
        df: DataFrame,
        dates: Collection[date] | None = None,
        bookmark: int = 0,
        scanned: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table, or the partitions that `read(dates)` returns, and return the written rows."""
        return self.draft(
            df, dates if self._stored(self._entries()) else None, bookmark, scanned
        ).publish()

    def append(self, df: DataFrame, bookmark: int = 0) -> DataFrame:
        """Append rows without rewriting files and return them. An empty append to an existing table is a no-op."""
        staged_write = self.draft(df, (), bookmark)
        if self.exists() and staged_write.rows.isEmpty():
            staged_write.swap.discard()
            return self.scan(None)
        return staged_write.publish()

    def unknown(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Only the partitions that `df` touches are scanned."""
        return (
            df.join(self.read(self._dates_in(df)), list(key_columns), "left_anti")
            if self.exists()
            else df
        )

    def surplus(self, df: DataFrame) -> DataFrame:
        """Return `df` minus the existing rows, respecting duplicate counts (EXCEPT ALL)."""
        return df.exceptAll(self.read(self._dates_in(df))) if self.exists() else df

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        bookmark: int = 0,
    ) -> DataFrame:
        """Overwrite the partitions that `df` touches with `merge_fn(existing_df, df)`."""
        dates = self._dates_in(df) if self.exists() else None
        return self.replace(merge_fn(self.read(dates), df), dates, bookmark)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        return self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(key_columns), "left_anti"
            ).unionByName(new_df),
        )

    def scan(
        self, directory: StoragePath | None, file_glob: str | None = None
    ) -> DataFrame:
        """Read `directory` with this table's schema, optionally filtered by `file_glob`. No directory reads as empty."""
        if directory is None:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).filter("false")
        df = self.spark.read.schema(self.schema).parquet(
            directory.path, pathGlobFilter=file_glob
        )
        return df.selectExpr(*self.schema.names)

    def _entries(self) -> list[str]:
        recover_swap(self._folder)
        return self._folder.names()

    def _stored(self, entries: Sequence[str]) -> Partitioning | None:
        """Infer the partitioning of the existing data, falling back to the configured one if there is no data."""
        columns = {
            name.partition("=")[0]
            for name in entries
            if not name.startswith(("_", "."))
        }
        candidates = (Partitioning(self._dated_by, grain) for grain in reversed(GRAINS))
        return (
            next(
                (candidate for candidate in candidates if candidate.column in columns),
                None,
            )
            if columns
            else self._wanted
        )

    def _dates_in(self, df: DataFrame) -> list[date] | None:
        return collect_distinct_dates(df, self._dated_by) if self._wanted else None

    def _read(self, partition_filter: Callable[[Partitioning], Column]) -> DataFrame:
        entries = self._entries()
        partitioning = self._stored(entries)
        if not entries or not partitioning:
            return self.scan(self._folder if entries else None)
        schema = StructType(
            [field for field in self.schema if field.name != partitioning.column]
        ).add(partitioning.column, "date")
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(partition_filter(partitioning))
            .selectExpr(*self.schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        directory: StoragePath,
        partitioning: Partitioning | None,
        bookmark: int,
        scanned: bool,
    ) -> None:
        df = df.selectExpr(*self.schema.names)
        use_concurrent_writers = (
            scanned and partitioning and partitioning.grain == "month"
        )
        if partitioning and partitioning.column not in df.columns:
            df = df.withColumn(
                partitioning.column,
                period_start(partitioning.dated_by, partitioning.grain),
            )
        if self._ordered_by:
            # A global sort reads its input twice, first to sample it. Only the work after the last shuffle is repeated.
            df = df.orderBy(*self._ordered_by)
        elif partitioning and self._regroup and not use_concurrent_writers:
            # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
            df = df.hint("rebalance", partitioning.column)
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in self._varied
        }
        buffer_options = _SMALL_BUFFER_OPTIONS if use_concurrent_writers else {}
        df.write.options(
            **_COMPRESSION_OPTIONS, **encoding_options, **buffer_options
        ).parquet(directory.path, partitionBy=partitioning and partitioning.column)
        if bookmark:
            (directory / f"{_BOOKMARK_PREFIX}{bookmark}").create_text("")
