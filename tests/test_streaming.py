"""Check that every stream's final output matches the batch SQL, regardless of arrival order and restarts."""

from __future__ import annotations

import dataclasses
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratemill.cli.catalog import STREAMS, InputTables
from ratemill.sources import schemas
from ratemill.sources.inputs import read_source
from ratemill.sources.tables import StagedWrite
from ratemill.sources.warehouse import Warehouse
from ratemill.specs import build_spec_sql
from tests import landing as sound
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    rows_of,
    read_source_rows,
    write_sources,
)

NUM_BATCHES = 3


def write_landing_batch(data_dir: str, landing_path: Path, batch_index: int) -> None:
    """Write a random third of the fetches and responses, so that most rows are late and duplicates span batches."""
    for name in ("incoming_rates", "daily_payloads"):
        rows = read_source_rows(data_dir, name)
        random.Random(1).shuffle(rows)
        table_dir = landing_path / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(
                schemas.SOURCE_SCHEMAS[name], rows[batch_index::NUM_BATCHES]
            ),
            table_dir / f"{batch_index}.parquet",
        )


@pytest.fixture(scope="module")
def breaking_roots():
    """Yield a set of warehouse roots; under any root added to it, the next write to each table fails before publish."""
    roots = set()
    failed_paths = set()
    original_publish = StagedWrite.publish

    def publish_with_failure(staged_write):
        table_path = staged_write.table.path
        if table_path.startswith(tuple(roots)) and table_path not in failed_paths:
            failed_paths.add(table_path)
            raise OSError("stopped on purpose")
        return original_publish(staged_write)

    with patch.object(StagedWrite, "publish", publish_with_failure):
        yield roots


@pytest.fixture(scope="module")
def runs(breaking_roots, started_cases, spark, awkward_dir, tmp_path_factory):
    landing_paths = {name: tmp_path_factory.mktemp(name) for name in STREAMS}

    def run_stream(name):
        landing_path = landing_paths[name]
        warehouse = Warehouse(spark, str(landing_path / "warehouse"), "month")
        warehouse.raw_rates().replace(read_source(spark, awkward_dir, "raw_fx_rates"))
        pq.write_table(
            pq.read_table(f"{awkward_dir}/load_runs.parquet"),
            landing_path / "load_runs.parquet",
        )
        write_landing_batch(awkward_dir, landing_path, 0)
        job = STREAMS[name](InputTables(warehouse, str(landing_path)))
        job.catch_up()

        # Fail the second batch before each table is published, then once more before Spark commits the batch.
        batch_results = []

        def process_then_fail(batch_df):
            batch_results.append(job.on_batch(batch_df))
            raise OSError("stopped on purpose")

        write_landing_batch(awkward_dir, landing_path, 1)
        breaking_roots.add(warehouse.root)
        while not batch_results:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                dataclasses.replace(job, on_batch=process_then_fail).catch_up()

        write_landing_batch(awkward_dir, landing_path, 2)
        spec_name = (
            "stream_insert_new_rates" if name == "new_rates" else f"stream_{name}"
        )
        assert_matches_sql(
            STREAMS[name](InputTables(warehouse, str(landing_path))).catch_up(),
            build_spec_sql(spec_name),
            awkward_dir,
        )

    return started_cases(test_batches_late_rows_and_restarts_change_nothing, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_batches_late_rows_and_restarts_change_nothing(request, runs, name):
    runs[request.node.name].result()


def test_quarantines_response_that_arrives_before_its_load_run(warehouse, tmp_path):
    sources = sound.sources()
    landing_path = write_sources(
        tmp_path / "landing", **{**sources, "load_runs": sources["load_runs"][1:]}
    )
    STREAMS["payload_upsert"](InputTables(warehouse, landing_path)).catch_up()
    quarantined_df = warehouse.table(
        "quarantine", "responses", "response_id bigint, reason string"
    ).read()
    assert sorted(rows_of(quarantined_df.filter("reason = 'unknown_run'"))) == [
        (response_id, "unknown_run") for response_id in range(3)
    ]
