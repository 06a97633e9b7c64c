"""Segmentation of each pair's history into pegged, calm and turbulent volatility regimes.

Returns are binned by magnitude relative to the pair's median move, with a separate bin for zero returns. A single
hidden Markov model (HMM) over these bins is trained on all pairs, so short histories benefit from long ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import PAIR_COLUMNS
from ratemill.learning.returns import (
    from_padded_matrix,
    iter_chunks,
    to_padded_matrix,
    collect_return_histories,
)
from ratemill.models.series import read_series
from ratemill.sources.scratch import materialize

REGIMES = ("pegged", "calm", "turbulent")

# Multiples of the pair's median move. A return's bin index is the number of edges that its magnitude exceeds.
_BIN_EDGES = np.array([0.0, 0.5, 1.0, 2.0, 3.0, 5.0])
_NUM_BINS = len(_BIN_EDGES) + 1
_CHUNK_PAIRS = 1_000


class RegimeModel(NamedTuple):
    """HMM parameters: the initial (`first`), transition (`switches`) and emission (`grades`) probabilities."""

    first: np.ndarray
    switches: np.ndarray
    grades: np.ndarray


# Initial parameters for training. They also act as pseudocounts, so a regime that never occurs keeps its meaning.
_PRIOR = RegimeModel(
    np.array([0.1, 0.7, 0.2]),
    np.array([[0.98, 0.01, 0.01], [0.002, 0.978, 0.02], [0.002, 0.04, 0.958]]),
    np.array(
        [
            [0.94, 0.01, 0.01, 0.01, 0.01, 0.01, 0.01],
            [0.03, 0.3, 0.27, 0.3, 0.08, 0.018, 0.002],
            [0.01, 0.13, 0.13, 0.24, 0.19, 0.2, 0.1],
        ]
    ),
)
_PRIOR_PSEUDOCOUNT = 50


def fit_regime_model(histories_df: DataFrame, tolerance: float = 2e-4) -> RegimeModel:
    """Fit the HMM with Baum-Welch, aggregating expected counts until the log-likelihood per return converges."""
    model, previous_mean_log_likelihood = _PRIOR, -np.inf
    while True:
        counts_df = histories_df.select("returns").mapInArrow(
            partial(_compute_partition_counts, model), "place bigint, value double"
        )
        totals = np.array(
            [
                total
                for _, total in sorted(
                    counts_df.groupBy("place").sum("value").collect()
                )
            ]
        )
        if not totals.any():
            break
        *expected_counts, (log_likelihood, num_returns) = np.split(
            totals, np.cumsum([param.size for param in model])
        )
        model = RegimeModel(*map(_smoothed_probabilities, expected_counts, _PRIOR))
        if log_likelihood / num_returns - previous_mean_log_likelihood < tolerance:
            break
        previous_mean_log_likelihood = log_likelihood / num_returns
    return model


def split_into_regimes(histories_df: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each pair's most likely regime sequence as numbered segments that cover all its returns.

    A segment's `start_date` is the date of the transition from `previous_regime`. `daily_volatility` is the root mean
    square of its clipped returns.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_PAIRS):
            observations, mask = _discretise_returns(chunk)
            path = _viterbi_decode(model, observations, mask)
            is_segment_start = mask & (np.diff(path, axis=1, prepend=-1) != 0)
            positions = np.broadcast_to(
                np.arange(path.shape[1], dtype=np.int32), path.shape
            )
            starts = from_padded_matrix(positions, is_segment_start)
            states = from_padded_matrix(path, is_segment_start)
            yield chunk.append_column("starts", starts).append_column("states", states)

    schema = f"{histories_df.schema.toDDL()}, starts array<int>, states array<int>"
    regime_names = F.lit(list(REGIMES))
    segment_index = F.col("place")
    start = F.col("start")
    segment_length = (
        F.coalesce(F.get("starts", segment_index + 1), F.size("dates")) - start
    )
    sum_of_squares = F.aggregate(
        F.slice("returns", start + 1, segment_length),
        F.lit(0.0),
        lambda acc, x: acc + x * x,
    )
    segments_df = histories_df.mapInArrow(decode, schema).select(
        "*", F.posexplode("starts").alias("place", "start")
    )
    return segments_df.select(
        *PAIR_COLUMNS,
        (segment_index + 1).alias("stretch_no"),
        F.get(regime_names, F.get("states", segment_index)).alias("regime"),
        F.get(regime_names, F.get("states", segment_index - 1)).alias(
            "previous_regime"
        ),
        F.get("dates", start).alias("start_date"),
        F.get("dates", start + segment_length - 1).alias("end_date"),
        segment_length.alias("moves"),
        F.sqrt(sum_of_squares / segment_length).alias("daily_volatility"),
    )


def _smoothed_probabilities(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    smoothed = counts.reshape(prior.shape) + _PRIOR_PSEUDOCOUNT * prior
    return smoothed / smoothed.sum(axis=-1, keepdims=True)


def _discretise_returns(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    returns, mask = to_padded_matrix(chunk["returns"])
    magnitudes = np.abs(returns)
    median_index = magnitudes.shape[1] - 1 - np.count_nonzero(magnitudes, axis=1) // 2
    median_move = np.take_along_axis(
        np.sort(magnitudes, axis=1), median_index[:, None], axis=1
    )
    return (
        np.searchsorted(
            _BIN_EDGES, magnitudes / np.where(median_move > 0, median_move, 1.0)
        ),
        mask,
    )


def _compute_partition_counts(
    model: RegimeModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_PAIRS):
        counts = _compute_expected_counts(model, *_discretise_returns(chunk))
        yield pa.record_batch({"place": np.arange(len(counts)), "value": counts})


def _compute_expected_counts(
    model: RegimeModel, observations: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Run the forward-backward algorithm, vectorised over pairs.

    Returns a flat array of expected counts in model field order, followed by the log-likelihood and the return count.
    """
    observations, mask = observations.T, mask.T
    emissions = np.where(mask[..., None], model.grades.T[observations], 1.0)
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scales = np.empty((*observations.shape, 1))
    for step, emission in enumerate(emissions):
        joint = emission * (forward[step - 1] @ model.switches if step else model.first)
        scales[step] = joint.sum(axis=1, keepdims=True)
        forward[step] = joint / scales[step]
    emissions /= scales
    for step in range(len(emissions) - 1, 0, -1):
        backward[step - 1] = (emissions[step] * backward[step]) @ model.switches.T

    posterior = forward * backward
    transition_counts = model.switches * (
        forward[:-1][mask[1:]].T @ (emissions * backward)[1:][mask[1:]]
    )
    emission_counts = [
        np.bincount(observations[mask], weights, _NUM_BINS)
        for weights in posterior[mask].T
    ]
    return np.concatenate(
        [
            posterior[0].sum(axis=0),
            transition_counts.ravel(),
            *emission_counts,
            [np.log(scales).sum(), mask.sum()],
        ]
    )


def _viterbi_decode(
    model: RegimeModel, observations: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding, vectorised over pairs. Padded positions repeat the pair's final state."""
    log_emissions = np.log(model.grades.T)[observations]
    log_transitions = np.log(model.switches)
    pair_indices = np.arange(len(observations))
    score = np.log(model.first) + log_emissions[:, 0]
    backpointers = np.zeros(log_emissions.shape, np.int32)
    for step in range(1, observations.shape[1]):
        candidate_scores = score[:, :, None] + log_transitions
        is_active = mask[:, step, None]
        backpointers[:, step] = np.where(
            is_active, candidate_scores.argmax(axis=1), np.arange(len(REGIMES))
        )
        score = np.where(
            is_active, candidate_scores.max(axis=1) + log_emissions[:, step], score
        )
    path = np.empty(observations.shape, np.int32)
    path[:, -1] = score.argmax(axis=1)
    for step in range(observations.shape[1] - 1, 0, -1):
        path[:, step - 1] = backpointers[pair_indices, step, path[:, step]]
    return path


def find_regimes(series_df: DataFrame) -> DataFrame:
    """Fit the regime model on all pairs and segment every pair that has at least one return."""
    histories_df = materialize(collect_return_histories(series_df))
    return split_into_regimes(histories_df, fit_regime_model(histories_df))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pegged, calm and turbulent segments of every pair in `data_dir`."""
    return find_regimes(read_series(spark, data_dir))
