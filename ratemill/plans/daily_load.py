"""Daily load: a valid, complete run overwrites all stored rates for its response date.

The response date can differ from the requested date: a request for a day when the market was closed may return the
previous trading day.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import RATE_SHUFFLE_KEY
from ratemill.functions.dates import is_in_dates
from ratemill.ingest.quarantine import quarantine_responses
from ratemill.ingest.responses import (
    extract_daily_rates,
    parse_daily_responses,
    read_daily_responses,
    get_invalid_responses,
)
from ratemill.operators.constraints import enforce_primary_key
from ratemill.operators.extremes import last_per_key
from ratemill.quality.audits import audit_runs, summarize_run_days
from ratemill.session import run_concurrently
from ratemill.sources.inputs import read_source, read_repartitioned
from ratemill.sources.scratch import materialize, materialize_with_metric
from ratemill.sources.tables import Table
from ratemill.sources.warehouse import Warehouse, create_working_copy

log = logging.getLogger(__name__)

LEDGER_SCHEMA = """
    run_id bigint, load_no int, responses bigint, outcome string, rows_deleted bigint, rows_written bigint,
    table_rows bigint, started_at timestamp_ntz, loaded_dates array<date>
"""


@dataclass(frozen=True)
class LoadReport:
    """Rows written per overwritten date and run counts per outcome, including rejected runs."""

    rows_per_date: dict[date, int]
    runs_per_outcome: dict[str, int]

    @property
    def is_refused(self) -> bool:
        """True if there were runs but none could be loaded, and none reported `no_data` (market closed)."""
        return (
            bool(self.runs_per_outcome)
            and not self.rows_per_date
            and "no_data" not in self.runs_per_outcome
        )


def run_daily_load(
    warehouse: Warehouse, landing: str, requested_date: date | None = None
) -> LoadReport:
    """Load the landed runs for one requested date, or all landed runs. The load is idempotent."""
    runs = _select_candidate_runs(
        read_source(warehouse.spark, landing, "load_runs"), requested_date
    )
    parsed = materialize(read_daily_responses(warehouse.spark, landing, runs))
    report = _load_and_record(
        warehouse, runs, parsed, _find_eligible_runs(runs, parsed)
    )
    return report if report.runs_per_outcome else LoadReport({}, {"not_landed": 1})


def run_new_loads(warehouse: Warehouse, landing: str) -> LoadReport:
    """Load the runs that have landed since the previous load. See `load_pending_runs`."""
    responses = read_repartitioned(
        warehouse.spark, landing, "daily_payloads", "response_id"
    )
    return load_pending_runs(
        warehouse, read_source(warehouse.spark, landing, "load_runs"), responses
    )


def get_ledger_table(warehouse: Warehouse) -> Table:
    """Return the ledger table, which records each processed run's load number and effect on the raw table."""
    return warehouse.table("audit", "run_ledger", LEDGER_SCHEMA)


def load_pending_runs(
    warehouse: Warehouse, runs: DataFrame, responses: DataFrame, load_no: int = 0
) -> LoadReport:
    """Load the runs that are not yet in the ledger, and record each as `loaded`, `superseded` or `refused`.

    A run must land after all its responses. Responses of processed runs are filtered out in the scan, and nothing is
    written if there are no new runs. A late-arriving run does not overwrite one that started after it. The ledger is
    written last, so a restart after an interruption reloads the same runs with the same result. Loads are numbered
    sequentially unless a scheduler passes its own `load_no`.
    """
    ledger = get_ledger_table(warehouse)
    raw = warehouse.raw_rates()
    # Safe to collect: there are only a few runs per day, regardless of how many rates they fetch.
    new_run_ids = [
        run_id
        for (run_id,) in ledger.unknown(runs, ["run_id"]).select("run_id").collect()
    ]
    if not new_run_ids:
        return LoadReport({}, {})
    is_new = F.expr(f"run_id IN ({', '.join(map(str, new_run_ids))})")
    runs = runs.filter(is_new).withColumn("is_asked", F.lit(True))
    parsed = materialize(parse_daily_responses(responses.filter(is_new)))
    loaded_runs = ledger.read().selectExpr(
        "run_id", "explode(loaded_dates) AS rate_date", "started_at"
    )
    eligible_runs = _find_eligible_runs(runs, parsed).unionByName(
        loaded_runs, allowMissingColumns=True
    )
    eligible_runs, dates = materialize_with_metric(
        eligible_runs, F.collect_set(F.when(F.col("is_asked"), F.col("rate_date")))
    )
    counts_before = materialize(
        raw.read(dates).groupBy("rate_date").agg(F.count("*").alias("rows_deleted"))
    )
    report = _load_and_record(warehouse, runs, parsed, eligible_runs)

    counts_after = (
        raw.read(dates).groupBy("rate_date").agg(F.count("*").alias("rows_written"))
    )
    selected_runs = (
        _select_latest_run_per_date(eligible_runs)
        .join(counts_before, "rate_date", "left")
        .join(counts_after, "rate_date")
    )
    new_eligible_runs = eligible_runs.filter("is_asked").selectExpr(
        "run_id", "true AS fit"
    )
    ledger_inputs = [
        runs,
        parsed.select("run_id", "response_id"),
        new_eligible_runs,
        selected_runs,
    ]
    outcome = (
        F.when(F.count("rate_date") > 0, "loaded")
        .when(F.count("fit") > 0, "superseded")
        .otherwise("refused")
    )
    entries = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ledger_inputs)
        .groupBy("run_id")
        .agg(
            F.count("response_id").alias("responses"),
            outcome.alias("outcome"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_deleted", "rows_written")
            ),
            F.max("started_at").alias("started_at"),
            F.sort_array(F.collect_list("rate_date")).alias("loaded_dates"),
        )
    )
    load_no = load_no or ledger.bookmark() + 1
    load_metadata = {
        "load_no": F.lit(load_no),
        "table_rows": F.lit(raw.read().count()).cast("bigint"),
    }
    ledger.append(entries.withColumns(load_metadata), load_no)
    return report


def overwrite_dates(
    warehouse: Warehouse, rates: DataFrame, dates: list[date]
) -> DataFrame:
    """Atomically overwrite all stored rows for `dates` with `rates`, and return the rows written for those dates."""
    raw = warehouse.raw_rates()
    is_replaced = is_in_dates("rate_date", dates)
    existing_rates = raw.read(dates)
    new_rates = rates.select(*raw.schema.names)
    warehouse.announce(existing_rates.filter(is_replaced).union(new_rates))
    return raw.replace(
        existing_rates.filter(~is_replaced).union(
            enforce_primary_key(new_rates, RATE_SHUFFLE_KEY)
        ),
        dates,
    ).filter(is_replaced)


def _load_and_record(
    warehouse: Warehouse, runs: DataFrame, parsed: DataFrame, eligible_runs: DataFrame
) -> LoadReport:
    rows_per_date, runs_per_outcome, _ = run_concurrently(
        warehouse.spark,
        lambda: _load_selected_runs(
            warehouse,
            extract_daily_rates(parsed, runs),
            dict(_select_latest_run_per_date(eligible_runs).collect()),
        ),
        lambda: _upsert_run_audit(
            warehouse, audit_runs(runs.filter("is_asked"), summarize_run_days(parsed))
        ),
        lambda: quarantine_responses(warehouse, get_invalid_responses(parsed, "daily")),
    )
    for day, row_count in rows_per_date.items():
        log.info("Loaded %d rows for %s", row_count, day)
    log.info("Runs by outcome: %s", runs_per_outcome)
    return LoadReport(rows_per_date, runs_per_outcome)


def _select_candidate_runs(runs: DataFrame, requested_date: date | None) -> DataFrame:
    """Return the requested runs (`is_asked`) plus later runs, whose rates an older run must not overwrite."""
    if requested_date is None:
        return runs.withColumn("is_asked", F.lit(True))
    runs = runs.withColumn("is_asked", F.col("requested_date") == requested_date)
    return runs.filter(
        F.col("started_at")
        >= runs.filter("is_asked").select(F.min("started_at")).scalar()
    )


def _find_eligible_runs(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the runs with no invalid responses, with one row per date on which the run covers all accepted bases."""
    return (
        summarize_run_days(parsed)
        .withColumn(
            "run_unusable", F.sum("unusable").over(Window.partitionBy("run_id"))
        )
        .filter("run_unusable = 0 AND has_all_bases AND rate_date IS NOT NULL")
        .join(runs, "run_id")
        .select("run_id", "rate_date", "started_at", "is_asked")
    )


def _select_latest_run_per_date(eligible_runs: DataFrame) -> DataFrame:
    """Select the latest run for each date with an eligible requested run, unless the ledger already lists it as loaded."""
    latest_runs = eligible_runs.groupBy("rate_date").agg(
        F.max(F.struct("started_at", "run_id", "is_asked")).alias("run"),
        F.max("is_asked").alias("is_asked"),
    )
    return latest_runs.filter("is_asked AND run.is_asked IS NOT NULL").select(
        "rate_date", "run.run_id"
    )


def _load_selected_runs(
    warehouse: Warehouse, rates: DataFrame, run_id_by_date: dict[date, int]
) -> dict[date, int]:
    if not run_id_by_date:
        log.warning("No run is sound and complete; the raw table stays as it is")
        return {}
    selected_keys_sql = ", ".join(
        f"(DATE '{day}', {run_id}L)" for day, run_id in run_id_by_date.items()
    )
    latest_rates = last_per_key(
        rates.filter(f"(rate_date, run_id) IN ({selected_keys_sql})"),
        RATE_SHUFFLE_KEY,
        ["response_id"],
    )
    return dict(
        sorted(
            overwrite_dates(warehouse, latest_rates, list(run_id_by_date))
            .groupBy("rate_date")
            .count()
            .collect()
        )
    )


def _upsert_run_audit(warehouse: Warehouse, audit: DataFrame) -> dict[str, int]:
    """Upsert each run's audit row into `audit/load_runs`, and return the run count per outcome."""
    audit = materialize(audit)
    warehouse.table("audit", "load_runs", audit.schema).upsert(audit, ["run_id"])
    return dict(sorted(audit.groupBy("outcome").count().collect()))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed runs into a copy of the raw table in `data_dir`, and return the resulting table."""
    warehouse = create_working_copy(spark, data_dir)
    run_daily_load(warehouse, data_dir)
    return warehouse.raw_rates().read()
