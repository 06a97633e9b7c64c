"""Next-day rate forecasting and trend classification.

Each model is shared by all pairs, trained on dates before a cutoff and evaluated on dates from the cutoff onwards.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import LONG_WINDOW_ROWS, PAIR_COLUMNS
from ratemill.functions.numeric import clip, log_ratio
from ratemill.functions.rates import trend_label
from ratemill.learning.returns import RETURN_LIMIT
from ratemill.models.series import pair_days, read_series, with_previous_rate
from ratemill.sources.scratch import materialize, materialize_with_count
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse

log = logging.getLogger(__name__)

TRAIN_CUTOFF_DATE = date(2025, 7, 1)
TREND_CLASSES = ("strengthening", "weakening", "unchanged")

_FEATURE_COLUMNS = ("last_return", "own_momentum", "recent_mean", "drift")
_NUM_RECENT_RETURNS = LONG_WINDOW_ROWS - 1
_OUTLIER_THRESHOLD = 0.05
_MIN_SCALE = 1e-6

# Features of the trend model and their bin widths. All four have a bounded range.
_TREND_BIN_WIDTHS = {
    "last_return": 0.25,
    "own_momentum": 0.05,
    "recent_mean": 0.1,
    "flat_share": 0.1,
}


@dataclass(frozen=True)
class Evaluation:
    """Stored predictions for the held-out dates and their evaluation metrics."""

    predictions: DataFrame
    scores: dict[str, float]


def build_next_day_features(series: DataFrame) -> DataFrame:
    """Return the actual rate and lagged features for each observation with at least 30 earlier ones.

    `anchor` is the previous rate, or the median of the last three if the previous rate is an outlier. Returns beyond
    3% are treated as 0 in the other features. `own_momentum` is the last return times the pair's autocorrelation.
    """
    pair_window = pair_days()
    filtered_return = F.col("calm_return")
    expanding_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    median_rate = F.sort_array(
        F.array(
            *[F.lag("exchange_rate", offset).over(pair_window) for offset in (1, 2, 3)]
        )
    )[1]
    is_outlier = (
        F.abs(log_ratio(F.col("previous_rate"), F.col("usual"))) > _OUTLIER_THRESHOLD
    )
    running_totals = {
        "returns": F.sum(filtered_return).over(expanding_window),
        "squares": F.sum(filtered_return * filtered_return).over(expanding_window),
        "flats": F.count_if(F.col("log_return") == 0.0).over(expanding_window),
    }

    def rolling_mean(total_col: str) -> Column:
        """Compute a rolling mean from the difference of two running totals, which is cheaper than a sliding frame."""
        return (
            F.col(total_col)
            - F.zeroifnull(F.lag(total_col, _NUM_RECENT_RETURNS).over(pair_window))
        ) / _NUM_RECENT_RETURNS

    autocorrelation = F.try_divide(
        F.sum(filtered_return * F.col("last_return")).over(expanding_window),
        F.col("squares"),
    )
    feature_cols = {
        "anchor": F.when(is_outlier, F.col("usual")).otherwise(F.col("previous_rate")),
        "own_momentum": F.col("last_return") * F.zeroifnull(autocorrelation),
        "recent_mean": rolling_mean("returns"),
        "drift": F.try_divide("returns", F.col("number") - 2),
        "scale": F.sqrt(rolling_mean("squares")) + _MIN_SCALE,
        "flat_share": rolling_mean("flats"),
    }
    lagged_cols = {
        "last_return": F.lag(filtered_return).over(pair_window),
        "usual": median_rate,
        "number": F.row_number().over(pair_window),
        **running_totals,
    }
    return (
        with_previous_rate(series)
        .withColumn(
            "calm_return",
            F.when(F.abs("log_return") > RETURN_LIMIT, 0.0).otherwise(
                F.col("log_return")
            ),
        )
        .withColumns(lagged_cols)
        .withColumns(feature_cols)
        .filter(F.col("number") > LONG_WINDOW_ROWS)
        .select(
            *PAIR_COLUMNS,
            "rate_date",
            "exchange_rate",
            "previous_rate",
            "last_return",
            *feature_cols,
        )
    )


def forecast_rates(
    series: DataFrame, cutoff: date = TRAIN_CUTOFF_DATE, coverage: float = 0.9
) -> DataFrame:
    """Forecast every rate from `cutoff` onwards, with a prediction interval at the given `coverage` level.

    The log move from the anchor is a linear function of the features. The interval's half-width is the pair's recent
    volatility times a multiplier calibrated to achieve this coverage on the training set.
    """
    features_df = materialize(
        build_next_day_features(series).drop("previous_rate", "flat_share")
    )
    train_df = features_df.filter(F.col("rate_date") < cutoff)
    move = log_ratio(F.col("exchange_rate"), F.col("anchor"))
    weights = _fit_least_squares(
        train_df.filter(F.abs(move) <= RETURN_LIMIT),
        [F.col(name) for name in _FEATURE_COLUMNS],
        move,
    )
    predicted_move = clip(
        sum(
            F.col(name) * weight
            for name, weight in zip(_FEATURE_COLUMNS, weights, strict=True)
        ),
        RETURN_LIMIT,
    )
    (multiplier,) = train_df.agg(
        F.percentile_approx(F.abs(move - predicted_move) / F.col("scale"), coverage)
    ).first()
    half_width = F.col("scale") * (
        NormalDist().inv_cdf((1 + coverage) / 2) if multiplier is None else multiplier
    )

    def to_rate(log_move: Column) -> Column:
        rate = F.col("anchor") * F.exp(log_move)
        return F.greatest(
            F.least(rate, F.lit(sys.float_info.max)), F.lit(sys.float_info.min)
        )

    return features_df.filter(F.col("rate_date") >= cutoff).select(
        *PAIR_COLUMNS,
        "rate_date",
        F.col("exchange_rate").alias("actual_rate"),
        to_rate(predicted_move).alias("forecast_rate"),
        to_rate(predicted_move - half_width).alias("lower_rate"),
        to_rate(predicted_move + half_width).alias("upper_rate"),
    )


def score_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the mean squared log error (errors clipped to 3%) and the prediction interval coverage."""
    actual = F.col("actual_rate")
    error = clip(log_ratio(F.col("forecast_rate"), actual), RETURN_LIMIT)
    is_covered = actual.between(F.col("lower_rate"), F.col("upper_rate"))
    coverage = F.avg(is_covered.cast("double"))
    return forecasts_df.agg(
        F.count("*").alias("rows"),
        F.avg(error * error).alias("loss"),
        coverage.alias("coverage"),
    )


def predict_trends(series: DataFrame, cutoff: date = TRAIN_CUTOFF_DATE) -> DataFrame:
    """Predict the trend of every observation from `cutoff` onwards using multinomial logistic regression.

    Features are binned and identical examples are aggregated into weighted rows. The solver then iterates over a
    training set whose size is bounded regardless of the size of the table.
    """
    scaled_cols = {
        name: F.col(name) / F.col("scale")
        for name in _TREND_BIN_WIDTHS
        if name in _FEATURE_COLUMNS
    }
    binned_cols = [
        F.rint(F.col(name) / bin_width).cast("int").alias(name)
        for name, bin_width in _TREND_BIN_WIDTHS.items()
    ]
    actual = trend_label(F.col("exchange_rate"), F.col("previous_rate")).alias(
        "actual_trend"
    )
    examples_df = materialize(
        build_next_day_features(series)
        .withColumns(scaled_cols)
        .select(*PAIR_COLUMNS, "rate_date", actual, *binned_cols)
    )
    train_df, num_train_rows = materialize_with_count(
        examples_df.filter(F.col("rate_date") < cutoff)
        .groupBy("actual_trend", *_TREND_BIN_WIDTHS)
        .count()
    )
    feature_vector = array_to_vector(F.array(*_TREND_BIN_WIDTHS).cast("array<double>"))
    test_df = examples_df.filter(F.col("rate_date") >= cutoff).withColumn(
        "features", feature_vector
    )
    class_names = F.lit(list(TREND_CLASSES))
    if not num_train_rows:
        scored_df = test_df.withColumn(
            "chances", F.lit([1 / len(TREND_CLASSES)] * len(TREND_CLASSES))
        )
    else:
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(TREND_CLASSES)}
        }
        label = (F.array_position(class_names, F.col("actual_trend")) - 1.0).alias(
            "label", metadata=label_metadata
        )
        regression = LogisticRegression(
            family="multinomial", weightCol="count", regParam=1e-3, tol=1e-4
        )
        model = regression.fit(
            train_df.select(feature_vector.alias("features"), label, "count")
        )
        scored_df = model.transform(test_df).withColumn(
            "chances", vector_to_array(F.col("probability"))
        )
    max_probability = F.array_max("chances")
    predicted = F.element_at(
        class_names, F.array_position("chances", max_probability).cast("int")
    )
    output_cols = (*PAIR_COLUMNS, "rate_date", "actual_trend")
    return scored_df.select(
        *output_cols,
        predicted.alias("predicted_trend"),
        max_probability.alias("probability"),
    )


def score_trends(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the majority-class baseline."""
    class_counts_df = predictions_df.groupBy("actual_trend").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("predicted_trend") == F.col("actual_trend")).alias("hits"),
    )
    return class_counts_df.selectExpr(
        "sum(rows) AS rows",
        "sum(hits) / sum(rows) AS accuracy",
        "max(rows) / sum(rows) AS majority_share",
    )


def evaluate_forecasts(
    warehouse: Warehouse, series: DataFrame, cutoff: date = TRAIN_CUTOFF_DATE
) -> Evaluation:
    """Store the rate forecasts from `cutoff` onwards and their evaluation metrics."""
    return _evaluate(
        warehouse, "rate_forecasts", forecast_rates(series, cutoff), score_forecasts
    )


def evaluate_trends(
    warehouse: Warehouse, series: DataFrame, cutoff: date = TRAIN_CUTOFF_DATE
) -> Evaluation:
    """Store the trend predictions from `cutoff` onwards and their evaluation metrics."""
    return _evaluate(
        warehouse, "trend_predictions", predict_trends(series, cutoff), score_trends
    )


def _evaluate(
    warehouse: Warehouse,
    table_name: str,
    predictions_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
) -> Evaluation:
    stored_df = warehouse.store("learned", table_name, predictions_df)
    scores = (
        warehouse.store("learned", f"{table_name}_scores", score_fn(stored_df))
        .first()
        .asDict()
    )
    log.info("Held-out scores of %s: %s", table_name, scores)
    return Evaluation(stored_df, scores)


def _fit_least_squares(
    df: DataFrame, features: list[Column], label: Column
) -> list[float]:
    """Build the normal equations in a single aggregation and solve them. All-zero features get a weight of 0."""
    sums = df.agg(
        *[F.sum(left * right) for left in features for right in (*features, label)]
    ).first()
    moments = np.array([total or 0.0 for total in sums]).reshape(len(features), -1)
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-9)[0].tolist()


def forecast_next_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rates in `data_dir` from July 2025 onwards, with 90% prediction intervals."""
    return evaluate_forecasts(
        create_scratch_warehouse(spark), read_series(spark, data_dir)
    ).predictions


def predict_next_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the trends of the rates in `data_dir` from July 2025 onwards."""
    return evaluate_trends(
        create_scratch_warehouse(spark), read_series(spark, data_dir)
    ).predictions
