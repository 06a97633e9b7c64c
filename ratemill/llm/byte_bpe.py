"""Byte-level BPE encoding with backtracking, and decoding.

Merging pairs by rank yields the unique segmentation in which all adjacent tokens are compatible, meaning that encoding
their concatenation returns the same two tokens. The encoder searches for this segmentation directly. At each position
it tries the longest token matched by an Aho-Corasick automaton and backtracks to shorter ones. No position is expanded
twice, so encoding takes linear time even for very long input without spaces. Bytes are mapped to Latin-1 characters
because the automaton operates on strings.
"""

from __future__ import annotations

import base64
from functools import cache, lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ratemill.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from ratemill.llm.corpus import select_id_and_text
from ratemill.llm.tasks import (
    Columns,
    WordCache,
    map_batches,
    map_text_batches,
    broadcast_per_worker,
)

# Pre-tokenizes text into contractions, words, numbers, punctuation and whitespace. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding and decoding often run in the same task with one Python worker each, so keep their memory usage low.
_SLICE_SIZE = 2**20
_MATCH_CACHE_SIZE = 2**19
_PAIR_CACHE_SIZE = 2**17


def encode_documents(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode the full text of each document, returning `doc_id` and the token `ids`.

    Each line of `rank_file` holds a base64-encoded token and its rank. There are no special tokens. Null or empty text
    produces no ids. Every input row produces one output row, including duplicates and rows with a null `doc_id`. Other
    columns are ignored, and empty input returns an empty DataFrame. No shuffle is needed.
    """
    get_encoder = broadcast_per_worker(
        docs.sparkSession, _build_cached_encoder, rank_file
    )
    splitter = regex.compile(pattern)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        doc_matches = [
            pa.array(splitter.findall(text), pa.string())
            for text in batch["text"].to_pylist()
        ]
        ids_per_match = get_encoder()(
            pa.chunked_array(doc_matches, pa.string()).combine_chunks()
        )
        token_counts = segment_sums(
            list_lengths(ids_per_match),
            lengths_to_offsets([len(matches) for matches in doc_matches]),
        )
        return {
            "doc_id": batch["doc_id"],
            "ids": to_list_array(
                ids_per_match.flatten(), lengths_to_offsets(token_counts)
            ),
        }

    return map_text_batches(
        select_id_and_text(docs).drop("text_hash"),
        encode_batch,
        "doc_id bigint, ids array<int>",
        _SLICE_SIZE,
    )


def decode_documents(encoded_df: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode token ids, returning `doc_id`, `ids` and the `decoded` bytes, which may end mid-character.

    `decoded` is null if `ids` is null or contains a null or unknown id.
    """
    get_token_table = broadcast_per_worker(
        encoded_df.sparkSession, _build_token_table, rank_file
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        tokens = get_token_table()["token"].take(
            pc.index_in(batch["ids"].flatten(), get_token_table()["rank"])
        )
        decoded = pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(list_lengths(batch["ids"]))), b""
        )
        decoded = pc.if_else(batch["ids"].is_valid(), decoded, None)
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    ids_df = encoded_df.selectExpr("CAST(doc_id AS BIGINT)", "CAST(ids AS ARRAY<INT>)")
    schema = "doc_id bigint, ids array<int>, decoded binary"
    return map_batches(
        ids_df,
        decode_batch,
        schema,
        lambda batch: list_lengths(batch["ids"]),
        _SLICE_SIZE // 4,
    )


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file into a mapping from token to rank. The rank is also the token id."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BacktrackingEncoder:
    """BPE encoder for a single match of the split pattern. Tokens are stored as Latin-1 strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._reachable = cache(self._stay_apart)

    def encode(self, data: bytes) -> list[int]:
        """Return the token ids that merging by rank would produce. Input that is itself a token encodes to that token."""
        text = data.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        # Matches arrive ordered by end index, so the candidates at each position are sorted from shortest to longest.
        candidates: list[list[str]] = [[] for _ in text]
        for end_index, (offset, token) in self._automaton.iter(text):
            candidates[end_index - offset].append(token)
        tokens: list[str] = []
        position = 0
        while position < len(text):
            if not candidates[position]:
                position -= len(tokens.pop())
                continue
            token = candidates[position].pop()
            if (
                self._compatible(tokens[-1], token)
                if tokens
                else self._reachable(token)
            ):
                tokens.append(token)
                position += len(token)
        return [self._ranks[token] for token in tokens]

    def _stay_apart(self, *tokens: str) -> bool:
        """Check whether BPE on the concatenated bytes reproduces `tokens`, merging by lowest rank, then leftmost."""
        parts = list("".join(tokens))
        while True:
            pairs = (left + right for left, right in zip(parts, parts[1:]))
            merges = [
                (self._ranks[pair], index, pair)
                for index, pair in enumerate(pairs)
                if pair in self._ranks
            ]
            if not merges:
                return tuple(parts) == tokens
            _, index, pair = min(merges)
            parts[index : index + 2] = [pair]


def _build_cached_encoder(rank_file: bytes) -> WordCache:
    encoder = BacktrackingEncoder(parse_ranks(rank_file))

    def encode_matches(matches: pa.Array) -> pa.Array:
        match_bytes = matches.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(map(encoder.encode, match_bytes), pa.list_(pa.int32()))

    return WordCache(encode_matches, _MATCH_CACHE_SIZE)


def _build_token_table(rank_file: bytes) -> pa.RecordBatch:
    ranks = parse_ranks(rank_file)
    return pa.record_batch(
        {"token": list(ranks), "rank": pa.array(ranks.values(), pa.int32())}
    )
