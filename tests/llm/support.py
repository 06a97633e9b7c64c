"""Helpers for building small test corpora with edge-case rows. All generated text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that operators use for their output or intermediate columns.
COLLIDING_COLUMNS = """
    doc text_hash edit keep spans score secrets redacted shard bucket component pivot weight length piece start ids
    group word fold toxic position count first offset copy
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_STOPWORDS = "the of and to in is that it was for".split()


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Generate random synthetic words, about a third of which are stopwords."""
    return [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(length)
    ]


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with null, empty, blank, Unicode and very long texts, plus duplicate rows, duplicate ids and null ids."""
    rng = random.Random(99)
    duplicate_text, null_id_text = (" ".join(generate_words(rng, 60)) for _ in range(2))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (
            -4,
            "Ünï çödé İ ǅ 😀 漢字\x00 é \x1c\x85 it's 12³ <|endoftext|>\r\n\n  x▁y ~ ",
        ),
        (-5, " ".join(generate_words(rng, long_text_words))),
        (-6, "z" * 5_000),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-7, "another text under the same id"),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
    ]


def documents(spark, rows, lang=None):
    """Create a documents DataFrame with three partitions, a null source, and an extra column per colliding name."""
    full_rows = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return (
        create_df(spark, DOCUMENTS_SCHEMA, full_rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    return rows_of(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        Counter(map(repr, rows if isinstance(rows, list) else rows_of(rows)))
        for rows in (actual, expected)
    )
    unexpected, missing = (
        [row[:100] for row in rows][:4]
        for rows in (actual - expected, expected - actual)
    )
    assert not unexpected and not missing, f"surplus: {unexpected}, missing: {missing}"


def assert_columns_preserved(table) -> None:
    """Assert that an Arrow table starts with the `documents` columns and that the extra columns are unchanged."""
    expected_columns = [
        column.split()[0] for column in DOCUMENTS_SCHEMA.split(",")
    ] + COLLIDING_COLUMNS
    assert table.column_names[: len(expected_columns)] == expected_columns
    assert set(rows_of(table.select(COLLIDING_COLUMNS))) <= {tuple(COLLIDING_COLUMNS)}
