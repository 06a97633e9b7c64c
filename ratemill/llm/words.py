"""Tokenize a batch of texts into one flat word array, with hashes and collision-free codes for word n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratemill.llm.arrays import (
    factorize,
    list_lengths,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# Odd multipliers for two independent rolling hashes.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.

    Words are addressed by their index in `all`. Text `i` spans the indices from `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.all = tokens.flatten().filter(is_non_empty)
        self.counts = segment_sums(
            is_non_empty, lengths_to_offsets(list_lengths(tokens))
        )
        self.offsets = lengths_to_offsets(self.counts)

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts into lowercase alphanumeric words."""
        return cls(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
        )

    def __len__(self) -> int:
        return len(self.all)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.offsets[self.rows]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.counts[self.rows] - self.positions

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.all.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._coded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._coded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all windows of `width` words that fit within one text."""
        return np.flatnonzero(self.remaining >= width)

    def window_hashes(
        self, starts: np.ndarray, width: int, multiplier: int = HASH_MULTIPLIERS[0]
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the `width` words at each start index, truncated at the end of the text."""
        powers = np.cumprod(np.full(len(self), multiplier, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(multiplier, -1, 2**64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        ends = starts + np.minimum(self.remaining[starts], width)
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def window_codes(self, width: int) -> np.ndarray:
        """Return a collision-free code for the `width` words at each index, truncated at the end of the text."""
        codes = self.codes.astype(np.int64)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            codes = factorize(
                codes << 32
                | np.where(self.remaining > step, np.roll(codes, -step) + 1, 0)
            )
            current_width += step
        return codes

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words in each half-open index range with single spaces."""
        return pc.binary_join(
            to_list_array(
                self.all.take(concat_ranges(starts, ends)),
                lengths_to_offsets(ends - starts),
            ),
            " ",
        )
