"""Tests for the secret, toxicity and quality filters. All credentials, insults and junk text here are synthetic."""

from __future__ import annotations

import hashlib
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemill.llm import queries
from ratemill.llm.quality_rules import (
    jensen_shannon_distances,
    score_quality,
    build_language_profiles,
)
from ratemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    assert_rows_equal,
    documents,
    edge_case_rows,
    generate_words,
    read_sample_rows,
)
from tests.support import create_df, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
BASE_QUALITY_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
INSULTS = ("nitwit", "oaf", "blockhead", "dunce")


def make_toxic_text(rng, length):
    words = generate_words(rng, length) + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def test_detects_toxic_windows_at_any_position_without_overfitting_to_duplicates(spark):
    rng = random.Random(6)
    rows = [
        (
            doc_id,
            (
                " ".join(generate_words(rng, 80))
                if doc_id % 4
                else make_toxic_text(rng, 80)
            ),
        )
        for doc_id in range(400)
    ]
    duplicated_text = make_toxic_text(rng, 80)
    rows += [(400 + 4 * i, f"{duplicated_text} {i}") for i in range(30)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows[100:]]
    labels += [(100, 0), (101, None), (None, 1), (9_999, 1), (-1, 0), (-7, 0), (-7, 0)]
    model = fit_toxicity(
        documents(spark, rows + edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, labels),
    )

    sanitized_rows = [
        (1, " ".join(word for word in duplicated_text.split() if word not in INSULTS))
    ]
    toxic_suffix_rows = [
        (4, f"{' '.join(generate_words(rng, 20_000))} Oaf, NITWIT! (dunce)")
    ]
    actual = drop_toxic(
        documents(
            spark, rows[:100] + sanitized_rows + toxic_suffix_rows + edge_case_rows()
        ),
        model,
    ).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "text"]),
        [row for row in rows[:100] if row[0] % 4] + sanitized_rows + edge_case_rows(),
    )
    assert_columns_preserved(actual)


def test_toxicity_score_is_neutral_without_training_data(spark):
    model = fit_toxicity(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, []), window_words=2
    )
    assert set(
        rows_of(
            score_toxicity(documents(spark, edge_case_rows(10)), model).select("score")
        )
    ) == {(0.5,)}
    assert rows_of(score_toxicity(documents(spark, []), model)) == []


def test_toxicity_model_meets_minimum_f1_on_holdout_set(spark, sample_dir):
    labels = dict(
        rows_of(
            pq.read_table(f"{sample_dir}/labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    scored_rows = rows_of(queries.toxicity_scores(spark, sample_dir))
    for doc_id, is_holdout, score, predicted in scored_rows:
        assert is_holdout == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.8


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint_distributions():
    distances = jensen_shannon_distances(
        np.array([[3, 0], [0, 5], [0, 0], [1, 1]]), [1.0, 0.0]
    )
    assert distances == pytest.approx([0, 1, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_quality_filter_rejects_junk_and_base_metrics_match_brute_force(spark):
    rng = random.Random(8)
    corruptions = [
        lambda words: " ".join(words).upper(),
        lambda words: "### ".join(words),
        lambda words: " | ".join(word for word in words if len(word) > 4),
        lambda words: " ".join(word for word in words if len(word) > 4),
        lambda words: " ".join(str(rng.random()) for _ in words),
    ]
    clean_rows = [
        (doc_id, " ".join(generate_words(rng, rng.choice([50, 60, 400]))))
        for doc_id in range(100)
    ]
    junk_rows = [
        (100 + i, corrupt(generate_words(rng, 400)))
        for i, corrupt in enumerate(corruptions * 2)
    ]
    phrase = generate_words(rng, 25)
    unique_words = [f"w{i}" for i in range(50)]
    base_failure_rows = [
        (200, " ".join(generate_words(rng, 49))),
        (201, " ".join(phrase * 2 + unique_words[1:])),
        (202, "a a a a\n \n \nb<\nb<\r\nb<"),
    ]
    null_lang_rows = [(203, " ".join(phrase * 2 + unique_words)), *edge_case_rows()]
    docs = documents(spark, clean_rows + junk_rows + base_failure_rows, "xx").union(
        documents(spark, null_lang_rows)
    )
    actual = score_quality(docs, build_language_profiles(docs)).toArrow()
    rows = clean_rows + junk_rows + base_failure_rows + null_lang_rows
    assert_rows_equal(
        actual.select(BASE_QUALITY_COLUMNS),
        [(doc_id, *brute_force.base_quality_metrics(text)) for doc_id, text in rows],
    )
    assert_columns_preserved(actual)
    kept_ids = {
        doc_id
        for doc_id, is_kept in rows_of(actual.select(["doc_id", "kept"]))
        if is_kept
    }
    assert kept_ids >= {-5, *dict(clean_rows)} and kept_ids.isdisjoint(
        dict(junk_rows + base_failure_rows)
    )


def test_rare_languages_share_a_profile_and_medians_are_independent_of_partitioning(
    spark,
):
    rng = random.Random(14)
    to_cyrillic = str.maketrans(string.ascii_lowercase, "абцдефгхийклмнопярстувшжыз")
    common_lang_rows = [
        (doc_id, " ".join(generate_words(rng, 200))) for doc_id in range(40)
    ]
    rare_lang_rows = [
        (40 + doc_id, text.translate(to_cyrillic))
        for doc_id, text in common_lang_rows[:10]
    ]
    docs = documents(spark, common_lang_rows, "xx").union(
        documents(spark, rare_lang_rows, "yy")
    )
    profiles, repartitioned_profiles = (
        build_language_profiles(docs.repartition(num_partitions), languages=1)
        for num_partitions in (1, 7)
    )
    assert [profile.class_shares for profile in profiles] == [
        profile.class_shares for profile in repartitioned_profiles
    ]
    actual = score_quality(docs, profiles).select("lang", "nearest_lang", "kept")
    assert set(rows_of(actual)) == {("xx", "xx", True), ("yy", "mul", True)}


def test_quality_filter_falls_back_to_base_rules_without_profiles(spark):
    assert (
        build_language_profiles(documents(spark, []))
        == build_language_profiles(documents(spark, edge_case_rows(10)))
        == []
    )
    actual = score_quality(documents(spark, edge_case_rows(60)), []).select(
        "base_failed", "kept", "char_distance"
    )
    assert set(rows_of(actual)) == {(True, False, None), (False, True, None)}
    assert rows_of(score_quality(documents(spark, []), [])) == []


def test_quality_predictions_match_labels_on_sample_data(spark, sample_dir):
    actual = queries.quality_verdicts(spark, sample_dir).toArrow()
    expected = [
        (doc_id, *brute_force.base_quality_metrics(text))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_rows_equal(actual.select(range(7)), expected)
    labels = dict(
        rows_of(
            pq.read_table(f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    predictions = rows_of(actual.select(["doc_id", "base_failed", "kept"]))
    assert (
        np.mean(
            [
                labels[doc_id] == is_kept
                for doc_id, base_failed, is_kept in predictions
                if doc_id in labels and not base_failed
            ]
        )
        >= 0.99
    )
