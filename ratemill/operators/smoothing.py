"""Exponentially decayed sums computed with native window functions, avoiding a Python UDF for the recurrence."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_WEIGHT = 1e-30


def decayed_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    position_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Replace each column x in `decays` with its decayed sum, s[i] = x[i] + decay * s[i - 1].

    `position_col` must number each key's rows consecutively from 1. Leading nulls stay null.

    In closed form, s is a running sum of weighted values divided by the current weight. Over a long series the weights
    would exceed the range of a double, so they are reset for each chunk of rows and each chunk's total is carried
    forward to the next. History is never truncated.
    """
    if not all(0.0 < decay < 1.0 for decay in decays.values()):
        raise ValueError("a decay lies strictly between 0 and 1")
    chunk_size = max(1, int(math.log(_MIN_WEIGHT) / math.log(min(decays.values()))))
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    chunk_window = (
        Window.partitionBy(*key_cols, "stretch")
        .orderBy("step")
        .rowsBetween(*running_frame)
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("stretch", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    step = F.col("step")

    def sum_within_chunk(name: str, decay: float) -> Column:
        weight = F.pow(decay, chunk_size - step)
        return F.sum(F.col(name) * weight).over(chunk_window) / weight

    def add_carryover(name: str, decay: float) -> Column:
        chunk_totals = F.collect_list(F.when(step == chunk_size, F.col(name))).over(
            preceding_window
        )
        carryover = F.aggregate(
            chunk_totals, F.lit(0.0), lambda acc, total: acc * decay**chunk_size + total
        )
        return F.col(name) + carryover * F.pow(decay, step)

    chunk_cols = {
        "stretch": F.expr(f"({position_col} - 1) div {chunk_size}"),
        "step": F.expr(f"({position_col} - 1) % {chunk_size} + 1"),
    }
    return (
        df.withColumns(chunk_cols)
        .withColumns(
            {name: sum_within_chunk(name, decay) for name, decay in decays.items()}
        )
        .withColumns(
            {name: add_carryover(name, decay) for name, decay in decays.items()}
        )
        .drop(*chunk_cols)
    )
