"""End-to-end corpus pipeline tests with a case for each stage. The toxic text and credentials are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, prepare, run
from ratemill.llm.corpus import materialize_and_free_shuffle
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    assert_rows_equal,
    documents,
    edge_case_rows,
    generate_words,
)
from tests.llm.test_filters import LABELS_SCHEMA, make_toxic_text
from tests.llm.test_tokens import assert_tightly_packed, expected_pieces
from tests.support import SimulatedCrash, create_arrow_table, rows_of

BOILERPLATE_NOTICE = "All rights to this notice are reserved by nobody at all."


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    texts = {
        doc_id: (
            " ".join(generate_words(rng, 120))
            if doc_id % 4
            else make_toxic_text(rng, 120)
        )
        for doc_id in range(200)
    }
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, [(key, int(key % 4 == 0)) for key in texts]),
        tmp_path / "labels.parquet",
    )
    texts |= {
        201: texts[1],
        202: f"{texts[1]} and a little more",
        203: f"{texts[2][:99]} password=hunter2hunter2",
    }
    with_boilerplate = {
        key: f"{texts[key]}\n{BOILERPLATE_NOTICE}" for key in (1, 2, 3, 5, 6, 8)
    }
    edge_cases = edge_case_rows(3_000)

    non_toxic = {
        key: text for key, text in (texts | with_boilerplate).items() if key % 4
    }
    trimmed = non_toxic | {key: texts[key] for key in (1, 2, 3, 5)}
    deduped = {key: text for key, text in trimmed.items() if key not in (201, 202)}
    redacted = deduped | {203: f"{texts[2][:99]} password=[SECRET]"}
    deduped_edge_cases = edge_cases[:6] + edge_cases[7:]
    expected = [
        [*non_toxic.items(), *edge_cases],
        [*trimmed.items(), *edge_cases],
        [*deduped.items(), *deduped_edge_cases],
        [*redacted.items(), *deduped_edge_cases],
    ]

    docs_df = documents(spark, [*(texts | with_boilerplate).items(), *edge_cases])
    for (_, stage), expected_rows in zip(STAGES[:-1], expected, strict=True):
        docs_df = materialize_and_free_shuffle(stage(spark, docs_df, str(tmp_path)))
        assert_rows_equal(docs_df.select("doc_id", "text"), expected_rows)
        assert_columns_preserved(docs_df.toArrow())
    packed = STAGES[-1][1](spark, docs_df, str(tmp_path)).toArrow()
    assert_rows_equal(packed.select(range(5)), expected_pieces(expected[-1], 4096))
    assert_tightly_packed(packed, 4096)


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        pq.write_table(create_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert rows_of(run(spark, str(tmp_path))) == []


def test_prepare_resumes_from_first_missing_table_after_crash(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    rows = [
        (1, "one two three"),
        (2, "One two three"),
        (3, "password=hunter2hunter2"),
        (4, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(create_arrow_table(LABELS_SCHEMA, []), tmp_path / "labels.parquet")
    output_dir = tmp_path / "output"
    failing_stages = [(name, simulate_crash) for name, _ in STAGES]
    monkeypatch.setattr("corpus_pipeline.STAGES", STAGES[:2] + failing_stages[2:])
    with pytest.raises(SimulatedCrash):
        prepare(spark, str(tmp_path), str(output_dir))
    monkeypatch.setattr("corpus_pipeline.STAGES", failing_stages[:2] + STAGES[2:])
    report = rows_of(
        prepare(spark, str(tmp_path), str(output_dir)).select("row_count", "size")
    )

    clean_rows = [rows[0], (3, "password=[SECRET]"), rows[3]]
    token_count = sum(
        length for _, _, _, length, _ in expected_pieces(clean_rows, 4096)
    )
    assert_rows_equal(
        pq.read_table(output_dir / "secret_scan").select(["doc_id", "text"]), clean_rows
    )
    assert report == [(4, 49), (4, 49), (4, 49), (3, 36), (3, 30), (1, token_count)]
    with pytest.raises(ValueError, match="holds the results of"):
        prepare(spark, str(tmp_path / "other"), str(output_dir))
