"""Generate Jaccard similarity join candidates by partitioning the shingle universe (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H shingles. All sets in a size band are hash-partitioned into the same H + 1
segments. The inverted index stores each segment's subset and its 1-deletion neighbourhood. A probing set allocates
0, 1 or 2 credits to each segment, H + 1 in total: one credit matches sets with an identical subset in that segment, and
two also match those that differ by one shingle. By the pigeonhole principle, any allocation finds every similar set.
Credits go to the shortest posting lists, which avoids empty segments and boilerplate, so most sets need no probes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ratemill.llm.arrays import (
    factorize,
    distinct,
    index_in,
    flatten_lists,
    is_first_occurrence,
    list_lengths,
    group_into_lists,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from ratemill.llm.shards import (
    Shards,
    apply_per_bucket,
    hashes_to_keys,
    combine_key_halves,
)
from ratemill.llm.tasks import Columns
from ratemill.llm.words import TokenizedTexts

_POSTINGS_SCHEMA = "bucket int, shard int, keys array<int>, repeats array<int>"
_LIST_LENGTHS_SCHEMA = (
    "shard int, bucket int, keys array<int>, subsets array<int>, deletions array<int>"
)
_CANDIDATE_LISTS_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, cost bigint, listed array<bigint>, probed array<bigint>"

# Flags in the two lowest bits of a key. _DELETION marks a 1-deletion signature rather than a whole subset. _VISITING
# marks a set that probes a band without being indexed in it.
_DELETION, _VISITING = 1, 2
_FLAGS = _DELETION | _VISITING


def shingle_starts(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return the start index of each shingle. A text with fewer than `width` words forms a single shingle."""
    return np.flatnonzero((words.remaining >= width) | (words.positions == 0))


def build_candidate_lists(shards: Shards, width: int, threshold: Fraction) -> DataFrame:
    """Return the posting lists that each document is indexed in (`listed`) and those it probes (`probed`).

    For any two similar documents, the larger probes a list that contains the other. Lists involving only one document
    are omitted. Also returns n_shingles, the probe `cost` and a 128-bit `digest` of the lower-cased text.
    """
    scheme = _SignatureScheme(width, threshold, shards.count)
    posting_lengths = apply_per_bucket(
        shards.each(scheme.post, _POSTINGS_SCHEMA),
        _compute_list_lengths,
        _LIST_LENGTHS_SCHEMA,
    )
    return shards.each_with(posting_lengths, scheme.allocate, _CANDIDATE_LISTS_SCHEMA)


@dataclass(frozen=True)
class _Signatures:
    """A shard's signature keys: one per segment, followed by one per deletion.

    A visit is a (set, size band) pair. The band is either the set's own or a lower one that may contain smaller matches.
    """

    sizes: np.ndarray
    visit_rows: np.ndarray
    credits_needed: np.ndarray
    segment_visits: np.ndarray
    key_segments: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _SignatureScheme:
    width: int
    threshold: Fraction
    buckets: int

    def post(self, docs: pa.RecordBatch) -> Columns:
        """Count the occurrences of each signature key in the shard, grouped by bucket."""
        keys, counts = np.unique(self._signatures(docs).keys, return_counts=True)
        buckets = distinct(keys >> 32)
        return {
            "bucket": buckets,
            "shard": pa.repeat(docs["shard"][0], len(buckets)),
            "keys": group_into_lists(keys >> 32, keys.astype(np.int32), buckets),
            "repeats": group_into_lists(keys >> 32, counts - 1, buckets),
        }

    def allocate(self, docs: pa.RecordBatch, posting_lengths: pa.Table) -> Columns:
        """Allocate each visit's credits to the shortest posting lists, and return each document's candidate lists."""
        signatures = self._signatures(docs)
        keys = signatures.keys
        segments = signatures.key_segments
        n_segments = len(signatures.segment_visits)
        shared_keys = combine_key_halves(
            np.repeat(
                posting_lengths["bucket"].to_numpy(),
                list_lengths(posting_lengths["keys"]),
            ),
            flatten_lists(posting_lengths["keys"]),
        )
        key_indices = index_in(keys & ~_FLAGS, shared_keys)
        subset_counts = np.maximum(
            np.append(flatten_lists(posting_lengths["subsets"]), 0)[key_indices]
            - (keys & _FLAGS == 0),
            0,
        )
        deletion_counts = np.append(flatten_lists(posting_lengths["deletions"]), 0)[
            key_indices[:n_segments]
        ]
        two_credit_costs = deletion_counts + np.bincount(
            segments, subset_counts, n_segments
        ).astype(np.int64)
        credits = _allocate_credits(
            subset_counts[:n_segments],
            two_credit_costs,
            signatures.segment_visits,
            signatures.credits_needed,
        )

        segment_rows = signatures.visit_rows[signatures.segment_visits]
        subset_probes = np.flatnonzero(
            (credits[segments] > keys & _DELETION) & (subset_counts > 0)
        )
        deletion_probes = np.flatnonzero((credits == 2) & (deletion_counts > 0))
        probe_rows = segment_rows[np.append(segments[subset_probes], deletion_probes)]
        probe_keys = np.append(
            keys[subset_probes] & ~_FLAGS, keys[deletion_probes] & ~_FLAGS | _DELETION
        )
        listed_indices = np.flatnonzero((key_indices >= 0) & (keys & _VISITING == 0))
        texts = (
            pc.ascii_lower(docs["text"])
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return {
            "doc_id": docs["doc_id"],
            "digest": list(map(xxhash.xxh3_128_digest, texts)),
            "n_shingles": signatures.sizes,
            "cost": np.bincount(
                probe_rows,
                np.append(
                    subset_counts[subset_probes], deletion_counts[deletion_probes]
                ),
                len(docs),
            ),
            "listed": _group_by_row(
                segment_rows[segments[listed_indices]], keys[listed_indices], len(docs)
            ),
            "probed": _group_by_row(probe_rows, probe_keys, len(docs)),
        }

    def _signatures(self, docs: pa.RecordBatch) -> _Signatures:
        shingles, sizes = self._sets(docs["text"])
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        valid_rows = np.flatnonzero(
            (sizes > 0) & docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        )
        min_bands = _size_band(-(-sizes[valid_rows] * numerator // denominator))
        own_bands = _size_band(sizes[valid_rows])
        visit_rows = np.repeat(valid_rows, own_bands - min_bands + 1)
        bands = concat_ranges(min_bands, own_bands + 1)
        visit_sizes = sizes[visit_rows]
        band_max_sizes = (1 << bands) - 1
        segment_counts = band_max_sizes * (denominator - numerator) // numerator + 1
        max_distances = (
            (visit_sizes + np.minimum(visit_sizes, band_max_sizes))
            * (denominator - numerator)
            // (denominator + numerator)
        )

        shingle_offsets = lengths_to_offsets(sizes)[visit_rows]
        segment_offsets = lengths_to_offsets(segment_counts)[:-1]
        segment_visits = parent_indices(segment_counts)
        shingles = shingles[
            concat_ranges(shingle_offsets, shingle_offsets + visit_sizes)
        ]
        segments = np.repeat(segment_offsets, visit_sizes) + (
            (splitmix64(shingles) >> 33).astype(np.int64)
            * np.repeat(segment_counts, visit_sizes)
            >> 31
        )
        # A subset's hash is a per-segment seed plus the sum of its shingle hashes, so a deletion is a subtraction.
        segment_ids = np.arange(len(segment_visits))
        subset_hashes = splitmix64(
            bands[segment_visits] << 40 | segment_ids - segment_offsets[segment_visits]
        )
        np.add.at(subset_hashes, segments, shingles)
        flags = np.where(bands == _size_band(visit_sizes), 0, _VISITING)[segment_visits]
        keys = (
            hashes_to_keys(
                np.append(subset_hashes, subset_hashes[segments] - shingles),
                self.buckets,
            )
            & ~_FLAGS
        )
        keys |= np.append(flags, flags[segments] | _DELETION)
        return _Signatures(
            sizes,
            visit_rows,
            max_distances + 1,
            segment_visits,
            np.append(segment_ids, segments),
            keys,
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles, and the number of distinct shingles per text."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts = shingle_starts(words, self.width)
        hashes = words.window_hashes(starts, self.width)
        rows = words.rows[starts]
        is_first = is_first_occurrence(hashes + splitmix64(rows))
        return hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each set size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _compute_list_lengths(postings: pa.Table) -> Columns:
    """Sum a bucket's key counts and return, per shard, the lengths of posting lists that can yield a candidate pair."""
    keys = flatten_lists(postings["keys"])
    counts = flatten_lists(postings["repeats"]) + 1
    groups = factorize(keys & ~_FLAGS)
    totals = np.bincount(
        groups << 2 | keys & _FLAGS, counts, 4 * (groups.max() + 1)
    ).reshape(-1, 4)
    is_shared = (totals.sum(axis=1) > 1) & (totals[:, 0] + totals[:, _VISITING] > 0)
    row_group_pairs = distinct(
        (parent_indices(list_lengths(postings["keys"])) << 32 | groups)[
            is_shared[groups]
        ]
    )
    rows = row_group_pairs >> 32
    shared_groups = row_group_pairs.astype(np.int32)
    group_keys = np.zeros(len(totals), np.int32)
    group_keys[groups] = keys & ~_FLAGS
    output_rows = distinct(rows)
    lengths = np.minimum(totals[shared_groups], 2**31 - 1).astype(np.int32)
    return {
        "shard": postings["shard"].take(output_rows),
        "bucket": postings["bucket"].take(output_rows),
        "keys": group_into_lists(rows, group_keys[shared_groups], output_rows),
        "subsets": group_into_lists(rows, lengths[:, 0], output_rows),
        "deletions": group_into_lists(rows, lengths[:, _DELETION], output_rows),
    }


def _allocate_credits(
    one_credit_costs: np.ndarray,
    two_credit_costs: np.ndarray,
    segment_visits: np.ndarray,
    credits_needed: np.ndarray,
) -> np.ndarray:
    """Return the credits per segment, greedily selecting the cheapest until each visit has as many as it needs."""
    credits = (one_credit_costs == 0).astype(np.int64) + (two_credit_costs == 0)
    deficits = credits_needed - segment_sums(
        credits, np.searchsorted(segment_visits, np.arange(len(credits_needed) + 1))
    )
    first_candidates, second_candidates = (
        np.flatnonzero((cost > 0) & (deficits[segment_visits] > 0))
        for cost in (one_credit_costs, two_credit_costs)
    )
    # A segment's second credit costs at least as much as its first and the sort is stable, so it is never picked alone.
    candidates = np.append(first_candidates, second_candidates)
    marginal_costs = np.append(
        one_credit_costs[first_candidates],
        np.maximum(one_credit_costs, two_credit_costs - one_credit_costs)[
            second_candidates
        ],
    )
    candidates = candidates[np.lexsort((marginal_costs, segment_visits[candidates]))]
    ranks = np.arange(len(candidates)) - np.searchsorted(
        segment_visits[candidates], segment_visits[candidates]
    )
    return credits + np.bincount(
        candidates[ranks < deficits[segment_visits[candidates]]], minlength=len(credits)
    )


def _group_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    return group_into_lists(rows[order], values[order], np.arange(n_rows))
