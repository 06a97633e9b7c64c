"""Tests for line dedup, substring dedup and the Jaccard join against reference implementations."""

from __future__ import annotations

import random
import zlib
from fractions import Fraction

import duckdb
import pytest

from ratemill.llm import queries
from ratemill.llm.jaccard_join import JaccardJoin
from ratemill.llm.line_dedup import dedup_lines, build_keep_bitmaps
from ratemill.llm.pigeonhole import build_candidate_lists
from ratemill.llm.shards import Shards
from ratemill.llm.substring_dedup import remove_repeats
from ratemill.operators.skew import ROWS_PER_SALT
from ratemill.specs import build_spec_sql
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    assert_rows_equal,
    documents,
    edge_case_rows,
    generate_words,
    read_sample_rows,
)
from tests.support import rows_of, settings

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.deduplicated_substrings]
)
def test_query_matches_sql_spec(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE documents AS FROM read_parquet(?)",
            [f"{small_dir}/documents.parquet"],
        )
        expected = connection.sql(build_spec_sql(query.__name__)).to_arrow_table()
    actual = query(spark, small_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def test_line_dedup_keeps_common_lines_only_in_last_document_across_batches(spark):
    rng = random.Random(1)
    line_pool = [f"Notice {i} ".ljust(rng.choice([39, 40, 60]), "é") for i in range(40)]
    line_transforms = [
        str,
        str.upper,
        lambda line: f"\t {line.replace('N', 'n')}\r",
        lambda line: f" {line}",
    ]

    def generate_text():
        lines = rng.choices(
            line_pool, [1 / rank for rank in range(1, 41)], k=rng.randint(1, 9)
        )
        return "\n".join(
            rng.choices(line_transforms, [6, 1, 3, 1])[0](line) for line in lines
        )

    rows = [(doc_id, generate_text()) for doc_id in range(80)] + edge_case_rows()
    rows += [
        (None, line_pool[0]),
        rows[3],
        (4, generate_text()),
        (90, "\n".join(["y" * 40] * 30)),
    ]
    rows += [
        (100 + i, "\n".join(["4" * 40] * 9 * (i < 4) + ["5" * 40] * 9))
        for i in range(5)
    ]
    with settings(spark, SMALL_BATCH_CONF):
        actual = dedup_lines(documents(spark, rows)).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "text", "n_lines", "n_dropped"]),
        brute_force.line_dedup(rows),
    )
    assert_columns_preserved(actual)
    assert all(
        n_chars == (None if text is None else len(text))
        for text, n_chars in rows_of(actual.select(["text", "n_chars"]))
    )


def test_builds_compressed_bitmaps_only_for_documents_with_dropped_lines(spark):
    rows = [(1, "\n".join(["shared"] + [""] * 7_999)), (2, "shared"), (3, "alone")]
    ((doc_id, _, bitmap),) = rows_of(
        build_keep_bitmaps(documents(spark, rows), min_chars=1, min_documents=2)
    )
    assert doc_id == 1 and len(bitmap) < 30
    assert zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS) == b"\x7f" + b"\xff" * 999


@pytest.mark.parametrize("width", [13, 4, 1])
def test_substring_dedup_is_exact_when_blocks_repeat_in_many_contexts(spark, width):
    """With a two-word vocabulary, most blocks have dozens of earlier occurrences with different continuations."""
    rng = random.Random(width)
    vocabulary = "ab" if width > 4 else "abcdefgh"
    rows = [
        (rng.randrange(10**12), " ".join(rng.choices(vocabulary, k=rng.randint(0, 70))))
        for _ in range(120)
    ]
    passage = generate_words(rng, 60)
    for doc_id in range(60):
        start = rng.randrange(20)
        excerpt = passage[start : start + rng.choice([12, 13, 14, 40])]
        rows.append(
            (
                doc_id,
                " ".join(
                    generate_words(rng, doc_id % 8)
                    + excerpt
                    + generate_words(rng, doc_id % 3)
                ),
            )
        )
    rows += [
        *edge_case_rows(),
        (None, " ".join(passage)),
        (70, " ".join(generate_words(rng, 20) * 3)),
    ]
    actual = remove_repeats(documents(spark, rows), width, shard_bytes=20_000).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "text", "n_words", "n_removed"]),
        brute_force.substring_dedup(rows, width),
    )
    assert_columns_preserved(actual)
    for repeats, n_removed in rows_of(actual.select(["repeats", "n_removed"])):
        assert sum(span["end"] - span["start"] for span in repeats) == n_removed
        assert all(
            first["end"] < second["start"]
            for first, second in zip(repeats, repeats[1:])
        )


def near_duplicate_rows():
    """Return near-duplicate clusters covering band boundaries, threshold ties, chains, boilerplate and a large group."""
    rng, texts = random.Random(7), []
    for length in (6, 9, 14, 20, 35, 37, 68, 70, 135, 260):
        base_words = generate_words(rng, length)
        texts += [
            base_words[:prefix_length]
            for prefix_length in range(length, length * 2 // 3, -max(1, length // 9))
        ]
    for length, num_copies in ((120, 150), (300, 12)):
        base_words = generate_words(rng, length)
        for _ in range(num_copies):
            edit_positions = set(
                rng.sample(range(length), rng.randint(0, length // 25))
            )
            texts.append(
                [
                    generate_words(rng, 1)[0] if position in edit_positions else word
                    for position, word in enumerate(base_words)
                ]
            )
    boilerplate = generate_words(rng, 50)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    texts += [boilerplate + generate_words(rng, rng.randint(3, 20)) for _ in range(60)]
    texts += [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        ["Two", "words"],
        ["two", "\tWORDS"],
        ["two"],
        ["É"],
        ["é"],
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    return [
        *rows,
        *edge_case_rows(),
        (20_000, "Another text under the same ID"),
        (None, " ".join(at_threshold)),
    ]


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (2, "0.3"), (1, "1")])
def test_candidate_lists_cover_all_similar_pairs(spark, width, threshold):
    rows = [row for row in near_duplicate_rows() if row[0] != -7]
    candidates = build_candidate_lists(
        Shards(documents(spark, rows), 50_000), width, Fraction(threshold)
    )
    lists_by_doc = {
        doc_id: (set(listed), set(probed))
        for doc_id, listed, probed in rows_of(
            candidates.select("doc_id", "listed", "probed")
        )
    }
    similar_pairs = brute_force.jaccard_pairs(rows, width, threshold)
    assert similar_pairs and all(
        lists_by_doc[a][0] & lists_by_doc[b][1]
        or lists_by_doc[a][1] & lists_by_doc[b][0]
        for a, b in similar_pairs
    )
    assert not lists_by_doc[-5][1]


def test_groups_match_brute_force_with_many_shards_tiles_and_salts(spark):
    rows = near_duplicate_rows()
    with settings(spark, {ROWS_PER_SALT[0]: "20"}):
        actual = JaccardJoin(shard_bytes=50_000, tile_bytes=20_000).groups(
            documents(spark, rows)
        )
    assert_rows_equal(actual, brute_force.jaccard_components(rows))


def test_links_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = [row for row in near_duplicate_rows() if row[0] != -7]
    similar_pairs, exact_duplicates = JaccardJoin(tile_bytes=50_000).links(
        documents(spark, rows)
    )
    canonical_ids = dict(rows_of(exact_duplicates))
    text_by_id = dict(rows)
    assert canonical_ids and all(
        text_by_id[duplicate_id] == text_by_id[canonical_id]
        and canonical_id < duplicate_id
        for duplicate_id, canonical_id in canonical_ids.items()
    )
    assert_rows_equal(
        similar_pairs,
        list(
            brute_force.jaccard_pairs(
                [row for row in rows if row[0] not in canonical_ids]
            )
        ),
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force.jaccard_components(read_sample_rows(sample_dir)),
    )


@pytest.mark.parametrize(
    "operator", [dedup_lines, remove_repeats, JaccardJoin().groups]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert rows_of(operator(documents(spark, []))) == []
