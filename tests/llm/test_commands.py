"""End-to-end tests for the corpus CLI commands. The toxic text and the password are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratemill.llm.commands import main
from tests.llm.support import assert_rows_equal, documents, generate_words
from tests.llm.test_filters import LABELS_SCHEMA, make_toxic_text
from tests.llm.test_neighbours import brute_force_knn, recall, create_vectors_df
from tests.support import create_df, rows_of

SAMPLE_TEXT = " ".join(generate_words(random.Random(10), 60))
ROWS = [(1, SAMPLE_TEXT), (2, SAMPLE_TEXT), (3, "password=hunter2")]


def run(*args):
    main(list(map(str, args)))


@pytest.mark.parametrize(
    ("command", "value", "expected"),
    [
        ("drop-lines --min-documents 2", "text", [(1, ""), *ROWS[1:]]),
        ("drop-passages --min-words 60", "text", [ROWS[0], (2, ""), ROWS[2]]),
        ("drop-copies", "text", ROWS[::2]),
        ("redact", "text", [*ROWS[:2], (3, "password=[SECRET]")]),
        ("judge-quality", "kept", [(1, True), (2, True), (3, False)]),
        ("count-tokens", "n_tokens >= 60", [(1, True), (2, True), (3, False)]),
        ("encode", "size(ids) >= 60", [(1, True), (2, True), (3, False)]),
    ],
)
def test_command_applies_operator(spark, tmp_path, command, value, expected):
    documents(spark, ROWS, "xx").write.parquet(str(tmp_path / "in"))
    run(*command.split(), tmp_path / "in", tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).selectExpr("doc_id", value), expected
    )


def test_pack_respects_capacity_and_does_not_overwrite_output(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "in"))
    run("pack", tmp_path / "in", tmp_path / "out", "--capacity", 32, "--end-id", 49_407)
    with pytest.raises(FileExistsError):
        run("pack", tmp_path / "in", tmp_path / "out")
    sequences = pq.read_table(tmp_path / "out")["ids"].to_pylist()
    assert max(map(len, sequences)) == 32 and sum(
        ids.count(49_407) for ids in sequences
    ) == len(ROWS)


def test_saved_toxicity_model_filters_unseen_documents(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        (
            doc_id,
            (
                " ".join(generate_words(rng, 80))
                if doc_id % 4
                else make_toxic_text(rng, 80)
            ),
        )
        for doc_id in range(340)
    ]
    documents(spark, rows[:300]).write.parquet(str(tmp_path / "known"))
    documents(spark, rows[300:]).write.parquet(str(tmp_path / "new"))
    create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    ).write.parquet(str(tmp_path / "labels"))
    run("fit-toxicity", tmp_path / "known", tmp_path / "labels", tmp_path / "model")
    run("drop-toxic", tmp_path / "new", tmp_path / "model", tmp_path / "out")
    assert_rows_equal(
        pq.read_table(tmp_path / "out").select([0, 1]),
        [row for row in rows[300:] if row[0] % 4],
    )


def test_saved_index_returns_nearest_neighbours(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(12).normal(size=(300, 7)).tolist()))
    create_vectors_df(spark, rows).write.parquet(str(tmp_path / "all"))
    create_vectors_df(spark, rows[::10]).write.parquet(str(tmp_path / "asked"))
    run("index", tmp_path / "all", tmp_path / "index")
    run(
        "search",
        tmp_path / "asked",
        tmp_path / "index",
        tmp_path / "out",
        "--nearest",
        3,
        "--recall",
        1,
    )
    assert (
        recall(
            rows_of(pq.read_table(tmp_path / "out")),
            brute_force_knn(rows, dict(rows[::10]), 3),
        )
        == 1
    )
