"""Warehouse layout: tables are stored under `<root>/<namespace>/<table>`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.domain import RATE_SHUFFLE_KEY
from ratemill.functions.rates import clean_pair_columns
from ratemill.sources import schemas
from ratemill.sources.files import StoragePath
from ratemill.sources.inputs import read_source
from ratemill.sources.publish import REPLACED, STAGED, recover_swap
from ratemill.sources.scratch import create_scratch_dir
from ratemill.sources.tables import Table, create_concurrent_writer_session

TARGETS = ("dev", "prod")
DEFAULT_GRAIN = "month"

_RAW_RATES_TABLE = ("raw", "raw_fx_rates")
_CHANGE_LOG_SCHEMA = (
    "change_no bigint, target_currency string, base_currency string, rate_date date"
)
_HIGH_CARDINALITY_FACT_COLUMNS = (
    "rate_key",
    "exchange_rate",
    "prev_day_rate",
    "rolling_7d_avg",
    "rolling_30d_avg",
    "rolling_30d_max",
    "rolling_30d_min",
    "volatility_30d_range",
)


def namespace(target: str, layer: str) -> str:
    """Return the namespace that holds a layer's models for a target, such as prod_marts."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {', '.join(TARGETS)}, not {target}")
    return f"{target}_{layer}"


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory. New date-partitioned tables use `grain`, either day or month."""

    spark: SparkSession
    root: str
    grain: str = DEFAULT_GRAIN

    def table(
        self,
        namespace_name: str,
        name: str,
        schema: str | StructType,
        dated_by: str | None = None,
    ) -> Table:
        """Return the named table, partitioned by the date column `dated_by` if given."""
        return Table(
            self.spark,
            f"{self.root}/{namespace_name}/{name}",
            schema,
            dated_by,
            self.grain if dated_by else None,
        )

    def raw_rates(self, note: str | None = None) -> Table:
        """Return the raw rates table. `note` is the DDL of an optional extra column that other jobs do not see."""
        return self.table(
            *_RAW_RATES_TABLE,
            f"{schemas.RATES_SCHEMA}, {note}" if note else schemas.RATES_SCHEMA,
            "rate_date",
        )

    def currency_list(self) -> Table:
        """Return the table holding the most recently loaded currency list."""
        return self.table(
            "raw", "currency_meta", f"line_id bigint, {schemas.CURRENCY_LIST_SCHEMA}"
        )

    def mart(self, namespace_name: str, name: str, by_month: bool = False) -> Table:
        """Return one of the three marts. The summary is sorted by month; a refresh also partitions it `by_month`."""
        path = f"{self.root}/{namespace_name}/{name}"
        schema = schemas.MART_SCHEMAS[name]
        if name == "kpi_monthly_summary":
            sort_columns = ("rate_month", "currency_pair")
            return Table(
                self.spark,
                path,
                schema,
                "rate_month",
                "month" if by_month else None,
                sort_columns,
            )
        if name == "fct_exchange_rates":
            # Shuffling these wide rows costs more than writing them, so at month grain each task writes one file per month.
            rebalance = self.grain == "day"
            return Table(
                self.spark,
                path,
                schema,
                "rate_date",
                self.grain,
                regroup=rebalance,
                varied=_HIGH_CARDINALITY_FACT_COLUMNS,
            )
        return self.table(namespace_name, name, schema)

    def store(self, namespace_name: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, such as a report, and return the written rows."""
        return self.table(namespace_name, name, df.schema).replace(df)

    def change_log(self) -> Table:
        """Return the log of cleaned keys affected by each raw table change. Its bookmark is the last change number."""
        return self.table("raw", "rate_changes", _CHANGE_LOG_SCHEMA)

    def announce(self, rates_df: DataFrame) -> None:
        """Record in the change log the keys of raw rows that are about to be inserted, updated or deleted.

        Every job calls this before modifying the raw table. If the job is interrupted in between, a refresh only
        recomputes rows that are already correct. Nothing is logged until a mart exists, as there is nothing to refresh.
        """
        if any(
            self.mart(namespace(target, "marts"), name).exists()
            for target in TARGETS
            for name in schemas.MART_SCHEMAS
        ):
            change_no = self.change_log().bookmark() + 1
            keys_df = (
                rates_df.withColumns(clean_pair_columns())
                .select(*RATE_SHUFFLE_KEY)
                .distinct()
            )
            self.change_log().append(
                keys_df.withColumn("change_no", F.lit(change_no).cast("bigint")),
                change_no,
            )

    def read_all(self) -> dict[str, DataFrame]:
        """Read every table that has files, keyed by `<namespace>_<table>`."""
        tables = {}
        root = StoragePath(self.spark, self.root)
        for namespace_name in root.names():
            for name in (
                name
                for name in (root / namespace_name).names()
                if not name.startswith("_")
            ):
                recover_swap(root / namespace_name / name)
                if (namespace_name, name) == _RAW_RATES_TABLE:
                    tables[f"{namespace_name}_{name}"] = self.raw_rates().read()
                elif name in schemas.MART_SCHEMAS:
                    tables[f"{namespace_name}_{name}"] = self.mart(
                        namespace_name, name
                    ).read()
                elif any(
                    file.endswith(".parquet")
                    for file in (root / namespace_name / name).file_names()
                ):
                    tables[f"{namespace_name}_{name}"] = self.spark.read.parquet(
                        (root / namespace_name / name).path
                    )
        return tables

    def superseded(self) -> list[str]:
        """List paths from earlier runs that no longer belong to any table. Call only while no job is running."""
        root = StoragePath(self.spark, self.root)
        for staging_dir in (
            root / namespace_name / STAGED for namespace_name in root.names()
        ):
            for name in (
                name for name in staging_dir.names() if name.endswith(".json")
            ):
                recover_swap(staging_dir.parent / name.removesuffix(".json"))
        directories = [
            root / namespace_name / subdir
            for namespace_name in root.names()
            for subdir in (REPLACED, STAGED)
        ]
        return [
            (directory / name).path
            for directory in directories
            for name in directory.names()
        ]


def create_scratch_warehouse(
    spark: SparkSession, grain: str = DEFAULT_GRAIN
) -> Warehouse:
    """Create an empty temporary warehouse that lasts for the lifetime of the application."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), grain)


def create_working_copy(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> Warehouse:
    """Create a scratch warehouse with a copy of the raw rates in `data_dir`, for jobs that modify the raw table."""
    warehouse = create_scratch_warehouse(spark, grain)
    copy_raw_rates(warehouse, data_dir)
    return warehouse


def copy_raw_rates(warehouse: Warehouse, data_dir: str) -> None:
    """Copy the raw rates from `data_dir` into the warehouse unchanged."""
    warehouse.raw_rates().replace(
        read_source(
            create_concurrent_writer_session(warehouse.spark), data_dir, "raw_fx_rates"
        ),
        scanned=True,
    )


def copy_currency_list(warehouse: Warehouse, data_dir: str) -> None:
    """Copy the currency list from `data_dir` unchanged. `line_id` is null because the rows have no source line."""
    currencies_df = read_source(warehouse.spark, data_dir, "currency_meta")
    warehouse.currency_list().replace(
        currencies_df.withColumn("line_id", F.lit(None).cast("bigint"))
    )
