"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Each document is split into blocks of half the minimum repeat length, so every repeat contains a full block of its
source. The index stores the earliest occurrence of each block (its anchor) and is probed with every rolling window of
the same length. The context around each matched anchor is shuffled to the probing documents, where each hit is extended
word by word in both directions. Overlapping extensions are merged into maximal repeats.

A block may also occur in several earlier documents with different context. Comparing every hit against all of them
would be quadratic. Instead, the few windows that extend past a hit's matched range are deduplicated against each other
by their 128-bit fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    is_run_start,
    range_mask,
    distinct,
    index_in,
    flatten_lists,
    list_lengths,
    to_list_array,
    group_into_lists,
    lengths_to_offsets,
    segment_sums,
)
from ratemill.llm.corpus import (
    wrap_documents,
    materialize_and_free_shuffle,
    unwrap_documents,
)
from ratemill.llm.shards import SHARD_BYTES, Shards, apply_per_bucket, hashes_to_keys
from ratemill.llm.tasks import Columns, make_text_udf
from ratemill.llm.words import HASH_MULTIPLIERS, TokenizedTexts
from ratemill.operators.skew import salted_join

MIN_WORDS = 13

_KEYS_SCHEMA = "bucket int, shard int, probes array<int>, blocks array<int>, doc_ids array<bigint>, places array<int>"
_HITS_SCHEMA = "shard int, readers array<int>, places array<int>"
_EXCERPTS_SCHEMA = "shard int, doc_id bigint, place int, position int, text string"
_SPANS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, high bigint, low bigint"
)
_EDIT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, repeats: array<struct<start: int, end: int>>>"


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that also occurs in a document with a smaller id.

    Words are compared without normalization, and matching uses the original text, however long. Returns the documents
    with `text` set to the remaining words joined by single spaces. Adds or replaces `n_words`, `n_removed` and
    `repeats` (the maximal removed ranges of word positions).

    Null and empty texts have no words and are unchanged. Rows with the same id are not deduplicated against each other,
    so duplicate rows get identical results. Rows with a null id have no words removed and never cause removals in other
    rows. Empty input yields empty output.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    shards = Shards(docs.filter(F.col("doc_id").isNotNull()), shard_bytes)
    matcher = _AnchorMatcher(min_words, shards.count)
    hits = apply_per_bucket(
        shards.each(matcher.post, _KEYS_SCHEMA), _probe_bucket, _HITS_SCHEMA
    )
    excerpts = shards.each_with(hits, matcher.quote, _EXCERPTS_SCHEMA)
    spans = materialize_and_free_shuffle(
        shards.each_with(excerpts, matcher.extend, _SPANS_SCHEMA)
    )

    repeats = spans.filter("high IS NULL").unionByName(
        _find_duplicate_windows(spans.filter("high IS NOT NULL"))
    )
    spans_by_doc = repeats.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined_df = wrap_documents(docs).join(
        materialize_and_free_shuffle(spans_by_doc), ["doc_id", "text_hash"], "left"
    )
    edited_df = joined_df.select(
        "doc",
        make_text_udf(_remove_spans, _EDIT_SCHEMA)("doc.text", "spans").alias("edit"),
    )
    edit = F.col("edit")
    return unwrap_documents(
        edited_df,
        edit.text,
        n_words=edit.n_words,
        n_removed=edit.n_removed,
        repeats=edit.repeats,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the windows whose fingerprint also occurs in a document with a smaller id."""
    doc_id_bounds = windows.groupBy("high", "low").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined_df = salted_join(
        windows, doc_id_bounds.filter("first < last"), ["high", "low"], ["doc_id"]
    )
    return joined_df.filter("doc_id > first").select(windows.columns)


@dataclass(frozen=True)
class _AnchorMatcher:
    """Per-shard matching stages. `place` is a word offset within the shard; `position` is one within the document."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past either side of a block it contains."""
        return self.window - self.block

    def post(self, docs: pa.RecordBatch) -> Columns:
        """Emit the earliest occurrence of each block and the probe keys of all unaligned windows, grouped by bucket."""
        words = TokenizedTexts(docs["text"])
        offsets, keys = self._rolling_keys(words)
        is_aligned = words.positions[offsets] % self.block == 0
        block_keys, first_indices = np.unique(keys[is_aligned], return_index=True)
        probe_keys = distinct(keys[~is_aligned])
        offsets = offsets[is_aligned][first_indices]
        bucket_ids = distinct(keys >> 32)
        return {
            "bucket": bucket_ids,
            "shard": pa.repeat(docs["shard"][0], len(bucket_ids)),
            "probes": group_into_lists(
                probe_keys >> 32, probe_keys.astype(np.int32), bucket_ids
            ),
            "blocks": group_into_lists(
                block_keys >> 32, block_keys.astype(np.int32), bucket_ids
            ),
            "doc_ids": group_into_lists(
                block_keys >> 32, docs["doc_id"].take(words.rows[offsets]), bucket_ids
            ),
            "places": group_into_lists(block_keys >> 32, offsets, bucket_ids),
        }

    def quote(self, docs: pa.RecordBatch, hits: pa.Table) -> Columns:
        """Extract the context around the anchors that each probing shard matched, merging overlapping excerpts."""
        words = TokenizedTexts(docs["text"])
        packed_hits = np.sort(
            flatten_lists(hits["readers"]).astype(np.int64) << 32
            | flatten_lists(hits["places"])
        )
        probe_shards = packed_hits >> 32
        offsets = packed_hits.astype(np.int32)
        starts = offsets - np.minimum(words.positions[offsets], self.reach)
        ends = offsets + np.minimum(words.remaining[offsets], self.window)
        is_excerpt_start = (
            is_run_start(probe_shards)
            | is_run_start(words.rows[offsets])
            | (starts > np.roll(ends, 1))
        )
        starts = starts[is_excerpt_start]
        ends = ends[np.roll(is_excerpt_start, -1)]
        return {
            "shard": probe_shards[is_excerpt_start],
            "doc_id": docs["doc_id"].take(words.rows[starts]),
            "place": starts,
            "position": words.positions[starts],
            "text": words.joined(starts, ends),
        }

    def extend(self, docs: pa.RecordBatch, excerpts: pa.Table) -> Columns:
        """Extend anchor hits and return the confirmed repeats, plus the unresolved windows with their fingerprints."""
        excerpts = excerpts.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        words = TokenizedTexts(
            pa.concat_arrays([docs["text"], *excerpts["text"].chunks])
        )
        doc_ids = np.append(docs["doc_id"].to_numpy(), excerpts["doc_id"].to_numpy())[
            words.rows
        ]
        base_positions = np.append(
            np.zeros(len(docs), np.int32), excerpts["position"].to_numpy()
        )
        is_aligned = (words.positions + base_positions[words.rows]) % self.block == 0
        hits, anchors = self._hits(words, words.offsets[len(docs)], is_aligned, doc_ids)

        is_later_doc = doc_ids[hits] > doc_ids[anchors]
        starts, ends = self._extensions(
            words, hits[is_later_doc], anchors[is_later_doc]
        )
        # A non-anchor block may still be part of a window's first occurrence, even within the anchor's document.
        hits = hits[is_later_doc | (is_aligned[hits] & (hits != anchors))]
        is_candidate = range_mask(
            hits - np.minimum(words.positions[hits], self.reach), hits + 1, len(words)
        )
        is_confirmed_window = range_mask(starts, ends - self.window + 1, len(words))
        unresolved_starts = np.flatnonzero(
            is_candidate & ~is_confirmed_window & (words.remaining >= self.window)
        )

        starts, ends = _find_marked_spans(words, range_mask(starts, ends, len(words)))
        is_confirmed_span = np.arange(len(starts) + len(unresolved_starts)) < len(
            starts
        )
        starts, ends = np.append(starts, unresolved_starts), np.append(
            ends, unresolved_starts + self.window
        )
        high, low = (
            words.window_hashes(starts, self.window, multiplier).view(np.int64)
            for multiplier in HASH_MULTIPLIERS
        )
        return {
            "doc_id": doc_ids[starts],
            "text_hash": docs["text_hash"].take(words.rows[starts]),
            "start": words.positions[starts],
            "end": words.positions[starts] + ends - starts,
            "high": pa.array(high, mask=is_confirmed_span),
            "low": pa.array(low, mask=is_confirmed_span),
        }

    def _rolling_keys(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        offsets = words.window_starts(self.block)
        return offsets, hashes_to_keys(
            words.window_hashes(offsets, self.block), self.buckets
        )

    def _hits(
        self,
        words: TokenizedTexts,
        num_local_words: int,
        is_aligned: np.ndarray,
        doc_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match windows in the first `num_local_words` words to the earliest block with the same key, if any."""
        offsets, keys = self._rolling_keys(words)
        block_indices = np.flatnonzero(is_aligned[offsets])
        block_indices = block_indices[
            np.argsort(doc_ids[offsets[block_indices]], kind="stable")
        ]
        match_indices = index_in(keys[offsets < num_local_words], keys[block_indices])
        return (
            offsets[offsets < num_local_words][match_indices >= 0],
            offsets[block_indices[match_indices[match_indices >= 0]]],
        )

    def _extensions(
        self, words: TokenizedTexts, hits: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each hit while it matches its anchor's context, and return the ranges of at least `window` words."""
        max_backward = np.minimum(
            np.minimum(words.positions[hits], words.positions[anchors]), self.reach
        )
        max_forward = np.minimum(
            np.minimum(words.remaining[hits], words.remaining[anchors]), self.window
        )
        starts = hits - _count_matching_words(
            words.codes, hits - 1, anchors - 1, -1, max_backward
        )
        ends = hits + _count_matching_words(words.codes, hits, anchors, 1, max_forward)
        is_long_enough = ends - starts >= self.window
        return starts[is_long_enough], ends[is_long_enough]


def _probe_bucket(postings: pa.Table) -> Columns:
    """Match a bucket's probe keys against its blocks, and return the cross-shard hits grouped by the anchor's shard."""
    shard_ids = postings["shard"].to_numpy()
    block_keys = flatten_lists(postings["blocks"])
    block_shards = np.repeat(shard_ids, list_lengths(postings["blocks"]))
    probe_shards = np.append(
        np.repeat(shard_ids, list_lengths(postings["probes"])), block_shards
    )
    doc_id_order = np.argsort(flatten_lists(postings["doc_ids"]))
    match_indices = index_in(
        np.append(flatten_lists(postings["probes"]), block_keys),
        block_keys[doc_id_order],
    )
    probe_shards = probe_shards[match_indices >= 0]
    anchors = doc_id_order[match_indices[match_indices >= 0]]
    cross_shard_hits = np.flatnonzero(probe_shards != block_shards[anchors])
    cross_shard_hits = cross_shard_hits[
        np.argsort(block_shards[anchors[cross_shard_hits]])
    ]
    probe_shards = probe_shards[cross_shard_hits]
    anchors = anchors[cross_shard_hits]
    anchor_shards = distinct(block_shards[anchors])
    return {
        "shard": anchor_shards,
        "readers": group_into_lists(block_shards[anchors], probe_shards, anchor_shards),
        "places": group_into_lists(
            block_shards[anchors],
            flatten_lists(postings["places"])[anchors],
            anchor_shards,
        ),
    }


def _count_matching_words(
    codes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of offsets, moving by `step`, up to `max_lengths`."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for i in range(max_lengths.max(initial=0)):
        active = active[max_lengths[active] > i]
        active = active[
            codes[left[active] + step * i] == codes[right[active] + step * i]
        ]
        lengths[active] = i + 1
    return lengths


def _find_marked_spans(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of words selected by `mask` within each text."""
    starts = np.flatnonzero(mask & ((words.positions == 0) | ~np.roll(mask, 1)))
    return (
        starts,
        np.flatnonzero(mask & ((words.remaining == 1) | ~np.roll(mask, -1))) + 1,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    text_offsets = np.repeat(words.offsets[:-1], list_lengths(spans))
    is_removed = range_mask(
        *(bound.to_numpy() + text_offsets for bound in spans.flatten().flatten()),
        len(words),
    )
    starts, ends = _find_marked_spans(words, is_removed)
    bounds = [words.positions[starts], words.positions[starts] + ends - starts]
    repeats = group_into_lists(
        words.rows[starts],
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.arange(len(texts)),
    )
    kept_counts = segment_sums(~is_removed, words.offsets)
    text = pc.binary_join(
        to_list_array(words.all.filter(~is_removed), lengths_to_offsets(kept_counts)),
        " ",
    )
    columns = {
        "text": text,
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "repeats": repeats,
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
