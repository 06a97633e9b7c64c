"""Count the tokens in the best (Viterbi) unigram segmentation without materializing the tokens.

The distinct pre-tokens of many texts are inserted into a trie. The best score of a prefix does not depend on what
follows it, so each node's forward score is computed once from its ancestors and reused by all pre-tokens with that
prefix. A pre-token's count is stored at its terminal node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ratemill.llm.arrays import lengths_to_offsets, segment_sums
from ratemill.llm.tasks import (
    WordCache,
    utf8_byte_lengths,
    broadcast_per_worker,
    slice_by_size,
    make_text_udf,
)

# Scores are fixed-point integers in millionths of a nat, so sums are order-independent and ties are exact.
SCORE_UNIT = 1e-6

# Penalty in nats, relative to the rarest piece, for an out-of-vocabulary character. It counts as one token per byte.
UNKNOWN_PENALTY = 10.0

_TRIE_BATCH_BYTES = 2**18


def count_tokens(docs: DataFrame, log_probabilities: Mapping[str, float]) -> DataFrame:
    """Add or replace `n_tokens`, the length of the most probable segmentation of each full text into the given pieces.

    A space is prepended to the text, and each pre-token is a run of spaces plus everything up to the next space. Ties
    are broken in favour of the shortest segmentation. Null or empty text has no tokens. Rows are counted independently,
    regardless of id or other columns, and empty input yields empty output. No shuffle is required.
    """
    get_counter = broadcast_per_worker(
        docs.sparkSession, _build_cached_counter, dict(log_probabilities)
    )

    def count(texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = _pre_tokenize(texts)
        return pa.array(segment_sums(get_counter()(pre_tokens).to_numpy(), offsets))

    return docs.withColumn("n_tokens", make_text_udf(count, "bigint")("text"))


def load_piece_log_probabilities(model_proto: bytes) -> dict[str, float]:
    """Return the log probability of each normal piece in a SentencePiece model, with U+2581 replaced by a space.

    Unigram models store log probabilities directly. BPE models only store integer scores that rank the pieces, so their
    probabilities are derived from those ranks using Zipf's law.
    """
    model = SentencePieceProcessor(model_proto=model_proto)
    special_predicates = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(predicate(piece_id) for predicate in special_predicates)
    ]
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * normalizer)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


class TrieTokenCounter:
    """Counts tokens for a batch of pre-tokens. Each trie node holds its best (cost, tokens) and children by character."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        # Trie of reversed pieces, stored as nested dicts. The empty key holds the cost of the piece ending at that node.
        self._endings: dict = {}
        for piece, log_probability in log_probabilities.items():
            node = self._endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = round(-log_probability / SCORE_UNIT)
        self._unknown = round(
            (UNKNOWN_PENALTY - min(log_probabilities.values(), default=0)) / SCORE_UNIT
        )

    def count(self, pre_tokens: Iterable[str]) -> list[int]:
        """Return each pre-token's token count by inserting them into a new trie and scoring each node on creation."""
        root: dict = {}
        counts = []
        for pre_token in pre_tokens:
            children, path = root, [(0, 0)]
            for character in pre_token:
                if character not in children:
                    children[character] = self._forward(pre_token, path), {}
                best, children = children[character]
                path.append(best)
            counts.append(path[-1][1])
        return counts

    def _forward(self, pre_token: str, path: list[tuple[int, int]]) -> tuple[int, int]:
        """Return the best (cost, tokens) for the next prefix, given the results for all shorter prefixes in `path`."""
        last = len(path) - 1
        node, candidates = self._endings, []
        if "" not in node.get(pre_token[last], ()):
            candidates.append(
                (
                    path[last][0] + self._unknown,
                    path[last][1] + len(pre_token[last].encode()),
                )
            )
        for start in range(last, -1, -1):
            node = node.get(pre_token[start])
            if node is None:
                break
            if "" in node:
                candidates.append((path[start][0] + node[""], path[start][1] + 1))
        return min(candidates)


def _build_cached_counter(log_probabilities: Mapping[str, float]) -> WordCache:
    counter = TrieTokenCounter(log_probabilities)

    def count(pre_tokens: pa.Array) -> pa.Array:
        # Sort first so that size-bounded tries share nearly as many prefixes as a single trie would.
        order = pc.sort_indices(pre_tokens).to_numpy()
        counts = np.zeros(len(pre_tokens), np.int64)
        for batch_slice in slice_by_size(
            utf8_byte_lengths(pre_tokens)[order], _TRIE_BATCH_BYTES
        ):
            counts[order[batch_slice]] = counter.count(
                pre_tokens.take(order[batch_slice]).to_numpy(zero_copy_only=False)
            )
        return pa.array(counts)

    return WordCache(count)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens, and return it with each text's offset into that array."""
    prefixed_texts = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, "▁", " "), " "
    )
    prefixed_texts = pc.if_else(pc.equal(texts, ""), "", prefixed_texts)
    text_offsets = lengths_to_offsets(utf8_byte_lengths(prefixed_texts))
    data = pa.py_buffer(
        b"".join(prefixed_texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data
    ), np.searchsorted(starts, text_offsets)
