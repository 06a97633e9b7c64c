"""Anomaly detection that distinguishes bad quotes from real market moves.

A real move is corroborated: the pair's other fetches for that date agree with it, and pairs with the same base or
target move with it. A fetch's anomaly score, `surprise`, is its deviation from the rate implied by history and these
related quotes, in units of the pair's typical move. The threshold for a bad quote is learned from all scores together.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, RATE_SHUFFLE_KEY, PAIR_COLUMNS
from ratemill.functions.rates import clean_pair_columns
from ratemill.ingest.feed import FETCH_ORDER, get_accepted_fetches, rejection_reason
from ratemill.models.series import pair_days, filter_valid_rates
from ratemill.operators.skew import salted_join
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Minimum number of fetches per date for the median to be robust to one bad quote.
MIN_FETCHES_FOR_MEDIAN = 3

_MIN_MOVE = 1e-4
_SKETCH_ACCURACY = 1_000
_BINS_PER_LOG_UNIT = 8

# Scale of the bad-quote distribution relative to that of genuine quotes.
_OUTLIER_SCALE = 30.0


class AnomalyModel(NamedTuple):
    """Mixture model of anomaly scores.

    Genuine quotes follow Student's t with 4 degrees of freedom; bad quotes follow a much wider Cauchy distribution.
    """

    width: float
    bad_share: float

    def bad_probability(self, surprise):
        """Return the posterior probability of a bad quote, given a NumPy array or Column of anomaly scores."""
        z_score = surprise / self.width
        genuine_density = (1 + z_score * z_score / 4) ** -2.5 * (
            3 / 8 * (1 - self.bad_share)
        )
        bad_density = (1 + z_score * z_score / _OUTLIER_SCALE**2) ** -1.0 * (
            self.bad_share / (math.pi * _OUTLIER_SCALE)
        )
        return bad_density / (bad_density + genuine_density)


def score_fetches(incoming_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add `expected_rate`, `surprise`, `bad_probability` and `verdict` to each fetched row, keeping its input values.

    The verdict is `invalid` if the row fails validation for stored rates, `unknown` if it has no baseline,
    `bad_quote` if it is anomalous, `real_move` if it would be anomalous without corroborating quotes, and `ordinary`
    otherwise.
    """
    baselines_df = _with_related_moves(
        _compute_daily_baselines(get_accepted_fetches(incoming_df), raw_df)
    )
    validated_df = incoming_df.withColumns(
        {"spelled": F.struct(*PAIR_COLUMNS), "rejection": rejection_reason()}
    )
    joined_df = salted_join(
        validated_df.withColumns(clean_pair_columns()),
        baselines_df,
        RATE_SHUFFLE_KEY,
        FETCH_ORDER,
        "left",
    )

    log_rate = F.when(F.col("rejection").isNull(), F.log("exchange_rate"))
    anchor = F.col("anchor")
    candidate_levels = (
        anchor,
        anchor + F.col("base_move"),
        anchor + F.col("target_move"),
    )
    move_scale = F.col("usual_move") * F.col("horizon")
    history_score = (
        F.least(*[F.abs(log_rate - candidate) for candidate in candidate_levels])
        / move_scale
    )
    same_day_score = F.abs(log_rate - F.col("level")) / F.col("usual_move")
    # Trust the same-day consensus unless other pairs with the same target are available to cross-check it.
    anomaly_score = (
        F.when(~F.col("is_confirmed"), history_score)
        .when(F.col("target_move").isNull(), same_day_score)
        .otherwise(F.greatest(history_score, same_day_score))
    )
    expected_level = F.when(
        F.col("surprise") == same_day_score, F.col("level")
    ).otherwise(F.coalesce(*candidate_levels[::-1]))
    scored_df = materialize(
        joined_df.withColumn("surprise", anomaly_score).select(
            *[
                f"spelled.{name}" if name in PAIR_COLUMNS else name
                for name in incoming_df.columns
            ],
            "rejection",
            F.exp(expected_level).alias("expected_rate"),
            "surprise",
            (F.abs(log_rate - anchor) / move_scale).alias("surprise_alone"),
        )
    )

    model = fit_anomaly_model(scored_df)
    log.info(
        "Genuine surprises have a width of %.3g, and %.3g of all quotes are bad", *model
    )
    is_invalid = F.col("rejection").isNotNull()
    verdict = (
        F.when(is_invalid, "invalid")
        .when(F.col("surprise").isNull(), "unknown")
        .when(F.col("bad_probability") > 0.5, "bad_quote")
        .when(model.bad_probability(F.col("surprise_alone")) > 0.5, "real_move")
        .otherwise("ordinary")
    )
    probability = F.coalesce(
        F.when(is_invalid, 1.0),
        model.bad_probability(F.col("surprise")),
        F.lit(model.bad_share),
    )
    classified_df = scored_df.withColumn("bad_probability", probability).withColumn(
        "verdict", verdict
    )
    return classified_df.drop("rejection", "surprise_alone")


def fit_anomaly_model(scored_df: DataFrame, num_iterations: int = 100) -> AnomalyModel:
    """Fit the mixture model by expectation-maximisation on a histogram of the scores with a few hundred bins.

    Zero scores are excluded: a fetch that is its day's median scores zero by construction, so it carries no
    information about the spread.
    """
    bins = (
        scored_df.filter("surprise > 0")
        .groupBy(F.rint(F.log("surprise") * _BINS_PER_LOG_UNIT))
        .count()
        .collect()
    )
    model = AnomalyModel(width=1.0, bad_share=0.001)
    if not bins:
        return model
    bin_indices, counts = np.array(sorted(bins)).T
    scores = np.exp(bin_indices / _BINS_PER_LOG_UNIT)
    for _ in range(num_iterations):
        bad_counts = counts * model.bad_probability(scores)
        weighted_squares = scores**2 * 5 / (4 + (scores / model.width) ** 2)
        # Add one pseudocount per component to keep the estimates away from zero.
        width = math.sqrt(
            ((counts - bad_counts) @ weighted_squares + 1)
            / ((counts - bad_counts).sum() + 1)
        )
        model = AnomalyModel(width, float((bad_counts.sum() + 1) / (counts.sum() + 2)))
    return model


def _compute_daily_baselines(fetches_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the log rate (`level`), historical baseline (`anchor`) and typical move per fetched pair and date.

    The level is the median of the fetches if there are enough of them, falling back to the stored rate; both count as
    confirmed. The anchor is the median of the previous three levels, and `horizon` the square root of its age in days.
    """
    medians_df = (
        fetches_df.distinct()
        .groupBy(*RATE_SHUFFLE_KEY)
        .agg(
            F.percentile_approx("exchange_rate", 0.5, _SKETCH_ACCURACY).alias(
                "exchange_rate"
            ),
            F.when(F.count("*") >= MIN_FETCHES_FOR_MEDIAN, 2)
            .otherwise(0)
            .alias("trust"),
        )
    )
    combined_df = medians_df.unionByName(
        filter_valid_rates(raw_df).withColumn("trust", F.lit(1)),
        allowMissingColumns=True,
    )
    levels_df = (
        combined_df.repartition(*PAIR_SHUFFLE_KEY)
        .groupBy(*RATE_SHUFFLE_KEY)
        .agg(
            F.log(
                F.max(F.struct("trust", "loaded_at", "exchange_rate")).exchange_rate
            ).alias("level"),
            (F.max("trust") > 0).alias("is_confirmed"),
            F.max(F.col("trust") != 1).alias("is_fetched"),
        )
    )
    pair_window = pair_days()
    previous_levels = F.sort_array(
        F.collect_list("level").over(pair_window.rowsBetween(-3, -1))
    )
    anchored_df = levels_df.withColumns(
        {
            "earlier": previous_levels,
            "since": F.min("rate_date").over(pair_window.rowsBetween(-2, -1)),
        }
    )
    anchor = F.expr("get(earlier, int(size(earlier) div 2))")
    anchored_df = anchored_df.withColumns(
        {"anchor": anchor, "horizon": F.sqrt(F.datediff("rate_date", "since"))}
    )
    move = F.col("level") - F.col("anchor")
    pair_median_move = F.median(F.abs(move) / F.col("horizon")).over(
        Window.partitionBy(*PAIR_SHUFFLE_KEY)
    )
    moves_df = anchored_df.withColumns(
        {"move": move, "own_move": pair_median_move}
    ).filter("is_fetched")
    baselines_df = materialize(moves_df.drop("earlier", "since", "is_fetched"))

    # Blend in the median move across pairs so that pegged pairs and short histories do not get a near-zero scale.
    (global_median_move,) = baselines_df.agg(
        F.percentile_approx("own_move", 0.5, _SKETCH_ACCURACY)
    ).first()
    usual_move = F.hypot(
        F.coalesce("own_move", F.lit(0.0)), max(global_median_move or 0.0, _MIN_MOVE)
    )
    return baselines_df.withColumn("usual_move", usual_move).drop("own_move")


def _with_related_moves(baselines_df: DataFrame) -> DataFrame:
    """Add the daily median move of pairs with the same base and with the same target; null if there are no others."""

    def compute_median_moves(currency_col: str, output_col: str) -> DataFrame:
        # Take whichever of the two middle moves is closer to zero, so that a pair cannot corroborate its own move.
        middle_moves = F.percentile_approx("move", [0.49, 0.51], _SKETCH_ACCURACY)
        median_move = F.when(
            F.count("move") > 1,
            F.greatest(middle_moves[0], F.least(middle_moves[1], F.lit(0.0))),
        )
        return materialize(
            baselines_df.groupBy(currency_col, "rate_date")
            .agg(median_move.alias(output_col))
            .dropna()
        )

    base_moves_df = compute_median_moves("base_currency", "base_move")
    target_moves_df = compute_median_moves("target_currency", "target_move")
    joined_df = salted_join(
        baselines_df,
        base_moves_df,
        ["base_currency", "rate_date"],
        ["target_currency"],
        "left",
    )
    return materialize(
        joined_df.join(target_moves_df, ["target_currency", "rate_date"], "left")
    )


def learned_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fetched row in `data_dir` for the probability that it is a bad quote."""
    return score_fetches(
        read_source(spark, data_dir, "incoming_rates"),
        read_source(spark, data_dir, "raw_fx_rates"),
    )
