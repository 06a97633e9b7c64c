"""Tests for the ingestion parsers, using Python's json and csv modules as the reference."""

from __future__ import annotations

import csv
import json
import math
import random
import re
from datetime import date

from ratemill.ingest.currency_list import (
    get_valid_currencies,
    parse_currency_lines,
    read_csv_lines,
)
from ratemill.ingest.quarantine import validate_and_store_fetches
from ratemill.ingest.responses import (
    parse_range_responses,
    extract_range_rates,
    read_range_responses,
)
from ratemill.sources import schemas
from ratemill.sources.inputs import read_source
from tests import by_hand
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    create_df,
    rows_of,
    read_source_rows,
)

# Synthetic response bodies, most of them intentionally malformed.
VALID_BODY = '{"base":"EUR","rates":{"2025-03-04":{"AAA":1.25,"BBB":"8e1","EUR":1},"2025-03-05":{"AAA":-2}},"x":[{}]}'
EDGE_CASE_BODIES = [
    '{"rates":{"2025-03-04":{"A":null,"B":2,"A":1}}}',
    '{"rates":{"2025-03-04":{"A":1,"A":null}}}',
    '{"rates":{"2025-03-04":{"A":"x"},"2025-03-04":{"B":1}}}',
    '{"rates":5,"rates":{"2025-03-04":{"A":1}}}',
    '{"rates":{"2025-03-04":{"A":1}},"rates":null}',
    '{"rates":"{\\"2025-03-04\\":{\\"A\\":1}}"}',
    '{"rates":{"2025-03-04":"{\\"A\\":1}"}}',
    '{"Rates":{"2025-03-04":{"A":1}}}',
    '{"r\\u0061tes":{"2025-03-04":{"\\u00e9":1,"":2,"a\\"b":3}}}',
    '{"rates":{"2025-03-04":{"A":1e999}}}',
    '{"rates":{"2025-03-04":{"A":123456789012345678901234567890,"B":0.1234567890123456789}}}',
    '{"rates":{"2025-03-04":{"A":NaN}}}',
    '{"rates":{"2025-03-04":{"A":true}}}',
    '{"rates":{"2025-03-04":{"A":[1]}}}',
    '{"rates":{"2025-03-04":{"A":"1d"}}}',
    '{"rates":{"2025-03-04":{"A":"0x1p3"}}}',
    '{"rates":{"2025-03-04":{"A":""}}}',
    '{"rates":{"2025-03-04T00:00":{"A":1}}}',
    '{"rates":{"2025-03-04":null}}',
    "{'rates':{}}",
    '{"rates":{},}',
    '{"rates":{}}{"rates":{}}',
    '{"rates":{}},{"rates":{}}',
    '{"rates":{}}]}',
    "null",
    "7",
    " ",
]


def reference_parse(body):
    """Parse a date-range response body and return its rejection reason (None if valid) and its quotes."""

    def raise_invalid(text):
        raise ValueError(text)

    def parse_number(value):
        is_number = type(value) in (int, float) or re.fullmatch(r"[-+.\deE]+", value)
        return (
            float(value)
            if is_number and math.isfinite(float(value))
            else raise_invalid(value)
        )

    def parse_date(text):
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
            else raise_invalid(text)
        )

    try:
        fields = json.loads(body, parse_constant=raise_invalid).items()
    except (ValueError, TypeError, AttributeError):
        return "not_json", []
    try:
        daily_quotes = [
            (parse_date(text), quotes.items())
            for text, quotes in dict(fields)["rates"].items()
        ]
        return None, [
            (rate_date, code, parse_number(rate))
            for rate_date, quotes in daily_quotes
            for code, rate in quotes
        ]
    except (ValueError, TypeError, AttributeError, KeyError):
        return "bad_content", []


def assert_matches_reference_parser(parsed_df, responses):
    expected_reasons, expected_rates = [], []
    for response_id, base, _, _, status, fetched_at, body in responses:
        if status == 200:
            reason, quotes = reference_parse(body)
            expected_reasons.append((response_id, reason))
            expected_rates += [
                (response_id, day, base, code, rate, fetched_at)
                for day, code, rate in quotes
                if code != base
            ]
    assert sorted(
        rows_of(parsed_df.filter("http_status = 200").select("response_id", "reason"))
    ) == sorted(expected_reasons)
    assert sorted(rows_of(extract_range_rates(parsed_df))) == sorted(expected_rates)


def test_edge_case_and_fuzzed_bodies_match_reference_parser(spark):
    rng = random.Random(5)
    bodies = [VALID_BODY, *EDGE_CASE_BODIES]
    for _ in range(1500):
        position = rng.randrange(len(VALID_BODY))
        num_deleted = rng.randint(0, 2)
        bodies.append(
            VALID_BODY[:position]
            + rng.choice(["", *'{}[]",:\\ \n09e-.'])
            + VALID_BODY[position + num_deleted :]
        )
    day = LOADED_AT.date()
    responses = [
        (response_id, "EUR", day, day, 200, LOADED_AT, body)
        for response_id, body in enumerate(bodies)
    ]
    assert_matches_reference_parser(
        parse_range_responses(
            create_df(spark, schemas.RANGE_RESPONSES_SCHEMA, responses)
        ),
        responses,
    )


def test_sample_bodies_match_reference_parser(spark, sample_dir):
    assert_matches_reference_parser(
        read_range_responses(spark, sample_dir),
        read_source_rows(sample_dir, "range_payloads"),
    )


def test_reads_responses_from_json_lines(spark, tmp_path):
    response = {
        "response_id": 1,
        "base_currency": "EUR",
        "http_status": 200,
        "fetched_at": LOADED_AT.isoformat(),
    }
    (tmp_path / "range_payloads.json").write_text(
        json.dumps({**response, "payload": VALID_BODY}) + "\n"
    )
    parsed_df = read_range_responses(spark, str(tmp_path))
    assert_matches_reference_parser(
        parsed_df, [(1, "EUR", None, None, 200, LOADED_AT, VALID_BODY)]
    )


def test_currency_list_csv_round_trip(spark, tmp_path):
    rng = random.Random(9)

    def random_text():
        return "".join(rng.choices('ab ,"\\#€\t', k=rng.randint(0, 6))) or None

    rows = [
        (
            random_text(),
            random_text(),
            random_text(),
            random_text(),
            rng.choice([True, False, None]),
        )
        for _ in range(500)
    ]
    with open(tmp_path / "list.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [("code", "name", "region", "symbol", "is_major"), *rows]
        )
    currencies_df = get_valid_currencies(
        parse_currency_lines(read_csv_lines(spark, str(tmp_path / "list.csv")))
    )
    assert rows_of(currencies_df.orderBy("line_id").drop("line_id")) == rows


def test_every_fetched_row_is_accepted_or_quarantined(spark, warehouse, awkward_dir):
    incoming = read_source_rows(awkward_dir, "incoming_rates")
    validation_result = validate_and_store_fetches(
        warehouse, read_source(spark, awkward_dir, "incoming_rates")
    )
    rejected = [row for row in incoming if not by_hand.is_accepted(row)]
    assert_same_rows(validation_result.rejected.drop("reason"), rejected)
    assert sum(validation_result.rejected_per_reason.values()) == len(rejected)
    accepted = rows_of(validation_result.accepted)
    assert len(accepted) == len(incoming) - len(rejected)
    assert set(accepted) == by_hand.clean_incoming_rates(incoming)
