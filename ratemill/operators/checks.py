"""Column-level data quality checks. A failing check does not stop the others.

A uniqueness check shuffles only its own column, with date-prefixed values packed into one row per month. All other
checks on a table share one scan that each task pre-aggregates to a few counts. A final aggregation covers all tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.sources.scratch import materialize

_CHECK_KEY = ("table_name", "column_name", "test_name")

# One-based position of the two day digits in a date-prefixed string.
_DAY_POSITION = len("yyyy-mm-") + 1
_MAX_DAYS_IN_MONTH = 31


class FailureUnit(Enum):
    """What counts as one failure among the rows that match a check's `suspect` predicate."""

    ROWS = auto()
    VALUES = auto()
    REPEATED_VALUES = auto()


@dataclass(frozen=True, eq=False)
class Check:
    """A named check on a column. `suspect` can be any predicate that no row should satisfy."""

    name: str
    column: str
    suspect: Column
    counts: FailureUnit = FailureUnit.ROWS
    dated: bool = False


# Maps each table name to its DataFrame and checks.
CheckedTables = Mapping[str, tuple[DataFrame, Sequence[Check]]]


def not_null(column: str) -> Check:
    """Build a check that reports one failure per row with a null value."""
    return Check("not_null", column, F.isnull(column))


def unique(column: str, dated: bool = False) -> Check:
    """Build a check that reports one failure per duplicated value. Nulls pass.

    `dated` makes the check cheaper when most values start with a date. It does not change the result for any strings.
    """
    return Check(
        "unique", column, F.isnotnull(column), FailureUnit.REPEATED_VALUES, dated
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that reports one failure per distinct value not in `values`. Nulls pass."""
    return Check(
        "accepted_values", column, ~F.col(column).isin(*values), FailureUnit.VALUES
    )


def run_checks(tables: CheckedTables) -> DataFrame:
    """Return one row per check: `table_name`, `column_name`, `test_name`, `checked_rows`, `failures` and `passed`."""
    failure_count = F.count("failing_value") + F.sum("failing_rows")
    grouped = _aggregate_failures(tables).groupBy(*_CHECK_KEY)
    results_df = grouped.agg(
        F.sum("row_count").alias("checked_rows"), failure_count.alias("failures")
    )
    return results_df.withColumn("passed", F.col("failures") == 0)


def find_failing_values(tables: CheckedTables) -> DataFrame:
    """Return each `failing_value` of the value-level checks, with its `row_count`."""
    value_checks = {
        name: (df, [check for check in checks if check.counts is not FailureUnit.ROWS])
        for name, (df, checks) in tables.items()
    }
    # Row-level checks report no values. They run only if there are no value-level checks, giving an empty result.
    failures_df = _aggregate_failures(
        {name: table for name, table in value_checks.items() if table[1]} or tables
    )
    return failures_df.filter(F.col("failing_value").isNotNull()).drop("failing_rows")


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row once per check it fails, with `column_name` and `test_name` prepended."""
    flagged_df, failure_labels = df, []
    for check_id, check in enumerate(checks):
        is_failing = check.suspect
        if check.counts is FailureUnit.REPEATED_VALUES:
            duplicate_col = f"repeated_{check_id}"
            duplicates_df = (
                df.groupBy(F.col(check.column).alias(duplicate_col))
                .count()
                .filter("count > 1")
                .select(duplicate_col)
            )
            flagged_df = flagged_df.join(
                materialize(duplicates_df),
                F.col(check.column) == F.col(duplicate_col),
                "left",
            )
            is_failing = F.isnotnull(duplicate_col)
        failure_labels.append(
            F.when(is_failing, F.struct(*_check_label_columns(check)))
        )
    return flagged_df.select(F.inline(F.array(*failure_labels)), *df.columns).filter(
        "test_name IS NOT NULL"
    )


def _aggregate_failures(tables: CheckedTables) -> DataFrame:
    """Return the `row_count` per check and failing value, with all other rows counted under a null value.

    A row-level check produces only the null-value row, whose `failing_rows` holds its failure count.
    """
    labels, count_dfs = [], []
    for table_name, (df, checks) in tables.items():
        checks_by_id = dict(enumerate(checks, len(labels)))
        labels += [[table_name, check.column, check.name] for check in checks]
        shared_scan_checks = {
            check_id: check
            for check_id, check in checks_by_id.items()
            if check.counts is not FailureUnit.REPEATED_VALUES
        }
        count_dfs += [
            _count_duplicates(df, check_id, check)
            for check_id, check in checks_by_id.items()
            if check_id not in shared_scan_checks
        ]
        if shared_scan_checks:
            count_dfs.append(_count_violations(df, shared_scan_checks))
    # Add a zero-count row per check so that every check has a result, even on an empty table.
    count_dfs.append(
        count_dfs[0]
        .sparkSession.range(0, len(labels), 1, 1)
        .selectExpr("int(id)", "string(NULL)", "0L", "0L")
    )
    unioned_df = reduce(DataFrame.union, count_dfs).toDF(
        "place", "failing_value", "row_count", "failing_rows"
    )
    count_cols = ("row_count", "failing_rows")
    totals_df = unioned_df.groupBy("place", "failing_value").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    label = F.lit(labels)[F.col("place")]
    return totals_df.select(
        *[label[index].alias(name) for index, name in enumerate(_CHECK_KEY)],
        "failing_value",
        *count_cols,
    )


def _count_duplicates(df: DataFrame, check_id: int, check: Check) -> DataFrame:
    values_df = df.select(F.when(check.suspect, F.col(check.column)).alias("value"))
    counts_df = (
        _count_by_month(values_df)
        if check.dated
        else values_df.groupBy("value").count()
    )
    return counts_df.selectExpr(
        str(check_id), "if(count > 1, string(value), NULL)", "count", "0L"
    )


def _count_by_month(values_df: DataFrame) -> DataFrame:
    """Return the `count` of each `value`, shuffling strings that differ only by day as one row of per-day counts.

    Partial aggregation alone would not shrink unique values. A string with no valid day is kept intact under day 0.
    """
    day_expr = f"substring(value, {_DAY_POSITION}, 2)"
    valid_days = ", ".join(f"'{day:02}'" for day in range(1, _MAX_DAYS_IN_MONTH + 1))
    count_exprs = ", ".join(
        f"count_if(day = {day})" for day in range(_MAX_DAYS_IN_MONTH + 1)
    )
    original_value_expr = (
        f"if(day = 0, stem, overlay(stem, lpad(string(day), 2, '0'), {_DAY_POSITION}))"
    )
    return (
        values_df.selectExpr(
            "value",
            f"if({day_expr} IN ({valid_days}), try_cast({day_expr} AS INT), 0) AS day",
        )
        .groupBy(
            F.expr(f"if(day = 0, value, overlay(value, '00', {_DAY_POSITION}))").alias(
                "stem"
            )
        )
        .agg(F.expr(f"array({count_exprs})").alias("counts"))
        .selectExpr("stem", "posexplode(counts) AS (day, count)")
        .filter("count > 0")
        .selectExpr(f"{original_value_expr} AS value", "count")
    )


def _count_violations(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Group by failing values and count failing rows in one scan. All valid rows fall into a single group."""
    group_cols = []
    agg_cols = [F.count("*").alias("row_count")]
    stack_rows = []
    for check_id, check in checks.items():
        name = f"check_{check_id}"
        if check.counts is FailureUnit.ROWS:
            agg_cols.append(F.count_if(check.suspect).alias(name))
            stack_rows.append(f"{check_id}, string(NULL), row_count, {name}")
        else:
            group_cols.append(F.when(check.suspect, F.col(check.column)).alias(name))
            stack_rows.append(f"{check_id}, string({name}), row_count, 0L")
    return (
        df.groupBy(*group_cols)
        .agg(*agg_cols)
        .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    )


def _check_label_columns(check: Check) -> tuple[Column, Column]:
    return F.lit(check.column).alias("column_name"), F.lit(check.name).alias(
        "test_name"
    )
