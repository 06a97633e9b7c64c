"""Tests for the ML models against brute-force references, holdout dates and synthetic data with known ground truth."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ratemill.learning import (
    anomalies,
    clusters,
    factors,
    garch,
    neighbours,
    next_day,
    regimes,
)
from ratemill.learning.returns import get_histories_for_base
from ratemill.models.series import build_daily_series, read_series
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_daily_rates,
    rates,
    rows_of,
    read_source_rows,
)


def make_rates_from_returns(base, target, returns):
    return make_daily_rates(base, target, np.exp(np.cumsum(returns)))


def get_holdout_observations(raw_rows):
    """Return the previous and actual rate of each holdout observation, keyed by (base, target, date)."""
    return {
        (*pair, day): (rates_by_date[previous_day], rates_by_date[day])
        for pair, rates_by_date in by_hand.series(raw_rows).items()
        for previous_day, day in pairwise(list(rates_by_date)[29:])
        if day >= date(2025, 7, 1)
    }


def test_forecasts_beat_naive_baseline_with_90_percent_interval_coverage(
    spark, warehouse, sample_dir
):
    def compute_loss(pairs):
        return np.mean(
            [
                min(math.log(forecast / actual) ** 2, 0.0009)
                for forecast, actual in pairs
            ]
        )

    expected = get_holdout_observations(read_source_rows(sample_dir, "raw_fx_rates"))
    evaluation = next_day.evaluate_forecasts(warehouse, read_series(spark, sample_dir))
    predictions = rows_of(evaluation.predictions)
    assert sorted(row[:4] for row in predictions) == sorted(
        (*key, actual) for key, (_, actual) in expected.items()
    )
    model_loss = compute_loss(
        (forecast, actual) for *_, actual, forecast, _, _ in predictions
    )
    coverage = np.mean(
        [lower <= actual <= upper for *_, actual, _, lower, upper in predictions]
    )
    assert model_loss <= 0.99 * compute_loss(expected.values())
    assert 0.85 <= coverage <= 0.96
    assert evaluation.scores == pytest.approx(
        {"rows": len(predictions), "loss": model_loss, "coverage": coverage}
    )


def test_trend_predictions_beat_majority_class_baseline(spark, warehouse, sample_dir):
    trend_by_sign = {1: "strengthening", -1: "weakening", 0: "unchanged"}
    holdout = get_holdout_observations(read_source_rows(sample_dir, "raw_fx_rates"))
    evaluation = next_day.evaluate_trends(warehouse, read_series(spark, sample_dir))
    predictions = rows_of(evaluation.predictions)
    expected = [
        (*key, trend_by_sign[np.sign(rate - previous_rate)])
        for key, (previous_rate, rate) in holdout.items()
    ]
    assert sorted(row[:4] for row in predictions) == sorted(expected)
    assert all(1 / 3 <= row[5] <= 1 for row in predictions)
    accuracy = np.mean([row[3] == row[4] for row in predictions])
    assert (
        accuracy
        >= max(Counter(row[3] for row in predictions).values()) / len(predictions)
        + 0.08
    )
    assert evaluation.scores["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("predict", [next_day.forecast_rates, next_day.predict_trends])
def test_predictions_have_no_lookahead_leakage(spark, awkward_dir, predict):
    raw_rows = read_source_rows(awkward_dir, "raw_fx_rates")
    cutoff_date = date(2025, 7, 2)
    perturbed_rows = [
        (day, *pair, rate * 1.02 if day >= cutoff_date else rate, loaded_at)
        for day, *pair, rate, loaded_at in raw_rows
    ]
    baseline, perturbed = (
        rows_of(predict(build_daily_series(rates(spark, rows))))
        for rows in (raw_rows, perturbed_rows)
    )
    assert {row[:3] for row in baseline} == set(get_holdout_observations(raw_rows))
    assert all(
        0 < value < math.inf
        for row in baseline
        for value in row[4:]
        if isinstance(value, float)
    )
    assert_same_rows(
        *(
            [row[:3] + row[4:] for row in rows if row[2] <= cutoff_date]
            for rows in (baseline, perturbed)
        )
    )


def test_clusters_are_compact_and_assign_pairs_to_nearest_centroid(spark, data_dir):
    actual = rows_of(clusters.cluster_pairs(spark, data_dir))
    histories = by_hand.clipped_returns(read_source_rows(data_dir, "raw_fx_rates"))
    returns_by_pair = {
        pair: np.array(list(returns.values()))
        for pair, returns in histories.items()
        if len(returns) >= 30
    }
    expected_features = [
        (*pair, float(np.mean(x > 0)), float(np.mean(x == 0)), float(np.std(x)))
        for pair, x in returns_by_pair.items()
    ]
    assert_same_rows([row[:5] for row in actual], expected_features)

    points, labels = np.array([row[2:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    assert set(labels) <= set(range(5))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = {
        label: np.square(points - points[labels == label].mean(axis=0)).sum(axis=1)
        for label in set(labels)
    }
    assigned_distances = np.array(
        [distances[label][index] for index, label in enumerate(labels)]
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0)) >= 0.95
    )
    assert assigned_distances.sum() <= 0.25 * np.square(points).sum()


def test_factors_match_svd(spark, warehouse, data_dir):
    raw_rows = read_source_rows(data_dir, "raw_fx_rates")
    (codes, vectors), histories = by_hand.eur_return_matrix(
        raw_rows
    ), by_hand.long_nonzero_return_series(raw_rows)
    components = np.linalg.svd(vectors, full_matrices=False).Vh[:3]
    explained_ratios = np.square(vectors @ components.T).sum(axis=1) / np.square(
        vectors
    ).sum(axis=1)
    explained_df = factors.store_factors(
        warehouse, get_histories_for_base(read_series(spark, data_dir))
    )
    counts = [len(histories["EUR", code]) for code in codes]
    assert_same_rows(
        explained_df, list(zip(codes, counts, explained_ratios.tolist(), strict=True))
    )
    stored_df = warehouse.table(
        "learned", "return_factors", "rate_date date, factor_1 double"
    ).read()
    assert abs(
        components[0] @ [value for _, value in sorted(rows_of(stored_df))]
    ) == pytest.approx(1)


def create_histories_df(spark, returns):
    days = [
        date(1990, 1, 1) + timedelta(days=offset) for offset in range(returns.shape[1])
    ]
    codes = [f"C{index}" for index in range(len(returns))]
    return spark.createDataFrame(
        pa.table(
            {
                "target_currency": codes,
                "dates": [days] * len(returns),
                "returns": list(returns),
            }
        )
    )


def test_factors_match_svd_for_long_histories(spark):
    rng = np.random.default_rng(4)
    returns = rng.normal(size=(60, 4)) @ rng.normal(0, 0.002, (4, 9_000)) + rng.normal(
        0, 0.002, (60, 9_000)
    )
    components = np.linalg.svd(returns, full_matrices=False).Vh[:3]
    explained_ratios = np.square(returns @ components.T).sum(axis=1) / np.square(
        returns
    ).sum(axis=1)
    expected = [
        (f"C{index}", 9_000, ratio)
        for index, ratio in enumerate(explained_ratios.tolist())
    ]
    assert_same_rows(
        factors.fit_factor_model(create_histories_df(spark, returns)).explained,
        expected,
    )


def test_garch_likelihood_is_no_worse_than_grid_search(spark, data_dir):
    grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]
    histories = by_hand.long_nonzero_return_series(
        read_source_rows(data_dir, "raw_fx_rates")
    )
    actual = rows_of(garch.garch_volatility(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*pair, len(returns)) for pair, returns in histories.items()
    )
    for base, target, _, alpha, beta, log_likelihood, next_volatility in actual:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        squared_returns = np.square(list(histories[base, target].values()))
        alphas, betas = np.array([(alpha, beta), *grid]).T
        variances = np.full(len(alphas), squared_returns.mean())
        omegas = squared_returns.mean() * (1 - alphas - betas)
        log_likelihoods = 0
        for squared_return in squared_returns:
            log_likelihoods -= (
                np.log(2 * np.pi * variances) + squared_return / variances
            ) / 2
            variances = omegas + alphas * squared_return + betas * variances
        assert (log_likelihood, next_volatility) == pytest.approx(
            (log_likelihoods[0], math.sqrt(variances[0])), rel=1e-9
        )
        assert log_likelihood >= log_likelihoods.max() - 0.01


def assert_near_neighbours(actual, codes, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    ranks = range(1, min(6, len(codes)))
    assert sorted(row[:2] for row in actual) == sorted(
        (code, rank) for code in codes for rank in ranks
    )
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    assert all(
        first[3] >= second[3]
        for first, second in pairwise(sorted(actual))
        if first[0] == second[0]
    )
    within_tolerance = []
    index_by_code = {code: index for index, code in enumerate(codes)}
    sorted_cosines = np.sort(cosines)
    for code, rank, neighbour, similarity in actual:
        assert (
            abs(similarity - cosines[index_by_code[code], index_by_code[neighbour]])
            <= 1e-6
        )
        within_tolerance.append(
            similarity >= sorted_cosines[index_by_code[code], -rank] - 0.05
        )
    assert np.mean(within_tolerance) >= 0.9


def test_approximate_neighbours_are_close_to_exact_neighbours(spark, data_dir):
    actual = rows_of(neighbours.approx_similar_currencies(spark, data_dir))
    assert_near_neighbours(
        actual, *by_hand.eur_return_matrix(read_source_rows(data_dir, "raw_fx_rates"))
    )


def test_neighbours_when_a_third_of_currencies_have_identical_returns(spark):
    rng = np.random.default_rng(1)
    bloc_returns = rng.normal(0, 0.005, (12, 110))
    currency_returns = [
        (
            bloc_returns[index % 12] + rng.normal(0, 0.004, 110)
            if index % 3
            else bloc_returns[0]
        )
        for index in range(300)
    ]
    raw_rows = [
        row
        for index, returns in enumerate(currency_returns)
        for row in make_rates_from_returns("EUR", f"C{index}", returns)
    ]
    neighbours_df = neighbours.find_similar_currencies(
        get_histories_for_base(build_daily_series(rates(spark, raw_rows))),
        block_vectors=32,
    )
    assert_near_neighbours(rows_of(neighbours_df), *by_hand.eur_return_matrix(raw_rows))


def test_neighbours_among_thousands_of_currencies(spark):
    rng = np.random.default_rng(5)
    returns = rng.normal(0, 0.005, (150, 100))[np.arange(4_000) % 150] + rng.normal(
        0, 0.003, (4_000, 100)
    )
    neighbours_df = neighbours.find_similar_currencies(
        create_histories_df(spark, returns), block_vectors=128
    )
    assert_near_neighbours(
        rows_of(neighbours_df), [f"C{index}" for index in range(4_000)], returns
    )


def test_recovers_synthetic_regimes_and_their_boundaries(spark):
    rng = np.random.default_rng(2)
    volatility_by_regime = {"pegged": 0.0, "calm": 0.002, "turbulent": 0.01}
    true_labels = ["calm"] * 120 + ["turbulent"] * 50 + ["calm"] * 80 + ["pegged"] * 50
    std_devs = np.array(
        [0.0] + [volatility_by_regime[regime] for regime in true_labels]
    )
    raw_rows = [
        row
        for index in range(20)
        for row in make_rates_from_returns("EUR", f"C{index}", rng.normal(0, std_devs))
    ]
    segments = sorted(
        rows_of(regimes.find_regimes(build_daily_series(rates(spark, raw_rows))))
    )
    predicted_labels = [
        regime
        for _, _, _, regime, _, _, _, return_count, _ in segments
        for _ in range(return_count)
    ]
    assert np.mean(np.array(predicted_labels) == np.array(true_labels * 20)) > 0.95


def test_regime_segments_cover_each_return_exactly_once(spark, data_dir):
    histories = by_hand.clipped_returns(read_source_rows(data_dir, "raw_fx_rates"))
    segments_by_pair = defaultdict(list)
    for row in sorted(rows_of(regimes.volatility_regimes(spark, data_dir))):
        segments_by_pair[row[:2]].append(row[3:])
    assert set(segments_by_pair) == {
        pair for pair, returns in histories.items() if returns
    }
    for pair, segments in segments_by_pair.items():
        remaining = list(histories[pair].items())
        last_regime = None
        for regime, previous_regime, start, end, return_count, volatility in segments:
            (days, returns), remaining = (
                zip(*remaining[:return_count], strict=True),
                remaining[return_count:],
            )
            assert (previous_regime, start, end) == (
                last_regime,
                days[0],
                days[-1],
            ) and regime != previous_regime
            assert volatility == pytest.approx(math.sqrt(np.mean(np.square(returns))))
            last_regime = regime
        assert not remaining


def test_distinguishes_bad_quotes_from_devaluation(spark):
    rng = np.random.default_rng(3)
    raw_rows = []
    incoming_rows = []
    bad_quotes = set()
    devaluation_quotes = set()
    for currency_index in range(12):
        log_rates = np.cumsum(rng.normal(0, 0.003, 70)) + 0.3 * (
            currency_index == 0
        ) * (np.arange(70) >= 65)
        for base in ("EUR", "USD", "INR"):
            history = make_daily_rates(
                base, f"C{currency_index}", np.exp(log_rates + rng.normal(0, 0.001, 70))
            )
            raw_rows += history[:60]
            for day_index, (day, _, target, rate, _) in enumerate(history[60:], 60):
                outlier_hour = rng.integers(0, 100)
                for hour in range(5):
                    quote = (
                        rate
                        * math.exp(rng.normal(0, 0.001))
                        * (1.3 if hour == outlier_hour else 1)
                    )
                    incoming_rows.append(
                        (
                            day,
                            base,
                            target,
                            quote,
                            datetime.combine(day, time()) + timedelta(hours=hour),
                        )
                    )
                    if hour == outlier_hour:
                        bad_quotes.add(incoming_rows[-1])
                    elif (currency_index, day_index) == (0, 65):
                        devaluation_quotes.add(incoming_rows[-1])
    quotes_by_label = defaultdict(set)
    for row in rows_of(
        anomalies.score_fetches(rates(spark, incoming_rows), rates(spark, raw_rows))
    ):
        quotes_by_label[row[-1]].add(row[:5])
    assert bad_quotes and quotes_by_label["bad_quote"] == bad_quotes
    assert devaluation_quotes and devaluation_quotes <= quotes_by_label["real_move"]


def test_every_fetched_row_is_scored(spark, data_dir):
    scored_rows = rows_of(anomalies.learned_quote_anomalies(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in scored_rows], read_source_rows(data_dir, "incoming_rates")
    )
    assert all(
        0 <= row[-2] <= 1 and (row[-1] != "invalid") == by_hand.is_accepted(row[:5])
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        next_day.forecast_next_rate,
        next_day.predict_next_trend,
        clusters.cluster_pairs,
        factors.return_factors,
        garch.garch_volatility,
        neighbours.approx_similar_currencies,
        regimes.volatility_regimes,
        anomalies.learned_quote_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
