"""Tests for byte-level BPE, unigram token counts and sequence packing against tokenizer libraries and brute force."""

from __future__ import annotations

import hashlib
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from ratemill.llm import queries
from ratemill.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from ratemill.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from ratemill.llm.packing_plan import plan_packing
from ratemill.llm.tasks import WordCache
from ratemill.llm.text_encoder import text_encoder
from ratemill.llm.token_counts import (
    UNKNOWN_PENALTY,
    TrieTokenCounter,
    count_tokens,
    load_piece_log_probabilities,
)
from ratemill.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    WORD_BPE_FILE,
    read_vocabulary,
)
from tests.llm.support import (
    assert_columns_preserved,
    assert_rows_equal,
    documents,
    edge_case_rows,
    generate_words,
    read_sample_rows,
)
from tests.support import create_df, rows_of

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@cache
def encoders(name=BYTE_BPE_FILE):
    ranks = parse_ranks(read_vocabulary(name))
    unsplit_encoding = tiktoken.Encoding(
        "whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    return (
        BacktrackingEncoder(ranks),
        unsplit_encoding,
        tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ),
    )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "byte_bpe_multi_50k.tiktoken"])
@hypothesis_settings
@given(text=st.text(max_size=40) | st.text("ab =-.0é漢", max_size=200))
def test_backtracking_encoder_matches_tiktoken(name, text):
    encoder, reference, _ = encoders(name)
    assert encoder.encode(text.encode()) == reference.encode_ordinary(text)


def test_long_text_without_whitespace_matches_tiktoken():
    encoder, reference, _ = encoders()
    for text in ("".join(random.Random(1).choices("acgt", k=50_000)), "-" * 20_001):
        assert encoder.encode(text.encode()) == reference.encode_ordinary(text)


def test_edge_case_documents_match_tiktoken_and_round_trip(spark):
    rows = edge_case_rows()
    ranks = read_vocabulary(BYTE_BPE_FILE)
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), ranks), ranks
    )
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, encoders()[2].encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_null_or_unknown_ids_decode_to_null(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None]), (3, [64, -5]), (4, [64]), (5, [])],
        "doc_id int, ids array<int>",
    )
    decoded_df = decode_documents(encoded_df, read_vocabulary(BYTE_BPE_FILE)).drop(
        "ids"
    )
    assert_rows_equal(
        decoded_df, [(1, None), (2, None), (3, None), (4, b"a"), (5, b"")]
    )


def test_sample_documents_round_trip(spark, small_dir):
    def compute_count_and_digests(text):
        ids = encoders()[2].encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_sample_rows(small_dir)
    ]
    assert_rows_equal(queries.byte_bpe_round_trip(spark, small_dir), expected)


def test_word_cache_returns_all_results_when_full():
    computed = []
    word_cache = WordCache(
        lambda words: computed.extend(words.to_pylist()) or pc.utf8_upper(words),
        limit=2,
    )
    assert [
        "".join(word_cache(pa.array(list(batch))).to_pylist())
        for batch in ("abca", "cbd")
    ] == ["ABCA", "CBD"]
    assert computed == list("abccd")


@hypothesis_settings
@given(
    pieces=st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), max_size=12
    ),
    words=st.lists(st.text("abé", max_size=8), max_size=8),
)
def test_trie_counts_tokens_of_lowest_cost_segmentation(pieces, words):
    unknown_cost = UNKNOWN_PENALTY - min(pieces.values(), default=0)

    def iter_segmentations(word):
        if not word:
            yield 0, 0
        for end in range(1, len(word) + 1):
            if word[:end] in pieces or end == 1:
                cost, tokens = (
                    (-pieces[word[:end]], 1)
                    if word[:end] in pieces
                    else (unknown_cost, len(word[0].encode()))
                )
                yield from (
                    (cost + suffix_cost, tokens + suffix_tokens)
                    for suffix_cost, suffix_tokens in iter_segmentations(word[end:])
                )

    assert TrieTokenCounter(pieces).count(words) == [
        min(iter_segmentations(word))[1] for word in words
    ]


def test_token_counts_match_unigram_model_on_full_texts(spark, small_dir):
    pieces = load_piece_log_probabilities(read_vocabulary(SENTENCEPIECE_FILE))
    fallback = [
        (name, min(pieces.values()))
        for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram([*fallback, *pieces.items()], unk_id=0, byte_fallback=True)

    def expected_counts(rows):
        return [
            (doc_id, len(model.tokenize(f" {text.replace('▁', ' ')}")) if text else 0)
            for doc_id, text in rows
        ]

    actual = count_tokens(documents(spark, edge_case_rows()), pieces).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "n_tokens"]), expected_counts(edge_case_rows())
    )
    assert_columns_preserved(actual)
    assert_rows_equal(
        queries.unigram_token_counts(spark, small_dir).select("doc_id", "n_tokens"),
        expected_counts(read_sample_rows(small_dir)),
    )


@hypothesis_settings
@given(
    histogram=st.dictionaries(
        st.integers(1, 100), st.integers(1, 9) | st.integers(1, 10**12), max_size=25
    )
)
def test_packing_plan_assigns_each_chunk_once_within_capacity(histogram):
    assigned_counts = Counter()
    plan = plan_packing(histogram, 100)
    for lengths, count in plan:
        assert count > 0 and 0 < sum(lengths) <= 100
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_packing_plan_is_optimal_on_best_fit_decreasing_worst_case():
    plan = plan_packing(
        {510: 600, 270: 600, 260: 600, 230: 1200},
        1000,
        small_share=0.2,
        group_counts=[5],
    )
    assert sum(count for _, count in plan) == 900


@cache
def text_encoders(name):
    return text_encoder(read_vocabulary(name)), Tokenizer.from_buffer(
        read_vocabulary(name)
    )


EDGE_CASE_FRAGMENTS = [
    *"aZßÿµªÉİΣJ'sT1.,!?:( \n\v\x85\xa0\u030c\u0301",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
@hypothesis_settings
@given(
    texts=st.lists(
        st.text(max_size=20)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join),
        max_size=9,
    )
)
def test_text_encoder_matches_tokenizers_library_on_full_texts(name, texts):
    encoder, reference = text_encoders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_BPE_FILE))
    encoded = [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
            ),
        )
        for doc_id, text in rows
    ]
    chunks = [
        (doc_id, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    return [
        (doc_id, start // capacity, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in chunks
    ]


def assert_tightly_packed(table, capacity):
    """Assert that the packing has no gaps or overflow and uses no more sequences than best-fit decreasing."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(table.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    free_space = []
    for length in sorted(table["length"].to_pylist(), reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    assert max(sequence_lengths.values()) <= capacity and len(sequence_lengths) <= len(
        free_space
    )


def test_packs_edge_cases_and_skewed_lengths_without_gaps(spark):
    rng = random.Random(3)
    rows = [
        (i, " ".join(generate_words(rng, rng.randint(1, 70)))) for i in range(200)
    ] + edge_case_rows(2_000)
    rows += [(1_000 + i, "the " * 20) for i in range(100)] + [
        (2_000, "the " * 127),
        (2_001, "the " * 128),
    ]
    packed_df = pack_chunks(
        chunk_documents(
            documents(spark, rows), read_vocabulary(WORD_BPE_FILE), 128, with_ids=True
        ),
        128,
    )
    actual = packed_df.toArrow()
    assert_rows_equal(actual.select(range(5)), expected_pieces(rows, 128))
    assert_tightly_packed(actual, 128)
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in rows_of(
        actual.select(["sequence_id", "offset", "ids"])
    ):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids


def test_sample_documents_are_tightly_packed(spark, small_dir):
    actual = queries.packed_pieces(spark, small_dir).toArrow()
    assert_rows_equal(
        actual.select(range(5)), expected_pieces(read_sample_rows(small_dir), 4096)
    )
    assert_tightly_packed(actual, 4096)


def test_pack_chunks_raises_on_null_or_oversized_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(create_df(spark, "length int", [(1,), (None,), (11,)]), capacity=10)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    ranks = read_vocabulary(BYTE_BPE_FILE)
    assert (
        rows_of(decode_documents(encode_documents(empty_df, ranks), ranks))
        == rows_of(count_tokens(empty_df, {}))
        == []
    )
    assert (
        rows_of(pack_chunks(chunk_documents(empty_df, read_vocabulary(WORD_BPE_FILE))))
        == []
    )
