"""Quality filters based on repetition counts, symbol counts and distance from per-language distributions.

Each language in the corpus gets a profile, built from all its documents, with two histograms: character classes and
most common words. All-caps text, symbol-heavy text, menus and word lists have a large Jensen-Shannon distance from
every profile. Sampling noise alone inflates the distance of short texts, so the thresholds loosen as texts get shorter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    range_mask,
    factorize,
    index_in,
    is_first_occurrence,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from ratemill.llm.tasks import Columns, map_text_batches, make_text_udf
from ratemill.llm.word_frequencies import word_frequencies
from ratemill.llm.words import TokenizedTexts

CHAR_CLASSES = (
    "ascii_lower",
    "other_letter",
    "upper",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"

NUM_COMMON_WORDS = 32
MAX_LANGUAGES = 200

# ISO 639 code for "multiple languages". Labels the profile shared by all less frequent languages.
FALLBACK_LANGUAGE = "mul"

# Fractions are quantized to this many steps to bound the size of the histogram used for the exact median.
_FRACTION_RESOLUTION = 10_000

_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "nearest_lang": "string",
    "char_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word distributions. The last word share covers all other words."""

    lang: str
    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Distances range from 0 to 1. The distance thresholds are the values for a very long text, and define the semi-axes
    of an ellipse that must contain the pair of distances, so a text that is moderately high on both also fails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.26
    max_word_distance: float = 0.28


def build_language_profiles(
    docs: DataFrame,
    num_common_words: int = NUM_COMMON_WORDS,
    languages: int = MAX_LANGUAGES,
) -> list[LanguageProfile]:
    """Build profiles for the top `languages` values of `lang` by document count, using all documents that have words.

    All remaining languages are pooled into one fallback profile. Rows with a null language are ignored.

    Documents are weighted equally regardless of length. Character class fractions are medians, so low-quality outliers
    do not skew the profile meant to detect them. Common words are ranked by document frequency, then lexicographically.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    top_langs = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(languages)
        .collect()
    )
    is_top_lang = F.col("lang").isin([row.lang for row in top_langs])
    labelled_df = labelled_df.withColumn(
        "lang", F.when(is_top_lang, F.col("lang")).otherwise(FALLBACK_LANGUAGE)
    )
    fractions_df = map_text_batches(
        labelled_df,
        _compute_class_fractions,
        ", ".join(["lang string", *(f"{name} double" for name in CHAR_CLASSES)]),
    )
    medians = F.array(
        *(F.median(F.rint(F.col(name) * _FRACTION_RESOLUTION)) for name in CHAR_CLASSES)
    )
    lang_stats = fractions_df.groupBy("lang").agg(
        F.count("*").alias("documents"), medians.alias("shares")
    )
    lang_stats = sorted(
        lang_stats.collect(), key=lambda row: (-row.documents, row.lang)
    )

    word_freq_df = word_frequencies(
        labelled_df.where(F.col("lang").isin([row.lang for row in lang_stats])),
        F.col("lang"),
    )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("documents"), "word")
    )
    top_words = sorted(
        word_freq_df.withColumn("rank", rank)
        .where(F.col("rank") <= num_common_words)
        .collect()
    )
    profiles = []
    for row in lang_stats:
        share_by_word = {
            word_row.word: word_row.shares / row.documents
            for word_row in top_words
            if word_row.group == row.lang
        }
        class_shares = tuple(share / (sum(row.shares) or 1) for share in row.shares)
        word_shares = (
            *share_by_word.values(),
            max(1 - sum(share_by_word.values()), 0.0),
        )
        profiles.append(
            LanguageProfile(row.lang, class_shares, tuple(share_by_word), word_shares)
        )
    return profiles


def score_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the following metrics, computed on each full text, replacing existing columns with the same names.

    * `n_words`, `word_chars`, `n_symbols`: the number of words, code points in those words, and symbols;
    * `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: the number of words covered by trigrams that occur more than once;
    * `base_failed`: true if the text has too few words or too many repeated words;
    * `nearest_lang`, `char_distance`, `word_distance`: the closest profile relative to the thresholds (the first on a
      tie) and the distances to it. The row's own `lang` is ignored, so a wrong or missing label has no effect;
    * `kept`: true if the text passes the base rules and the distances are within the thresholds.

    Null or empty text has no words and fails. With no profiles, the distances are null and only the base rules apply.
    Rows are scored independently, regardless of id, and empty input yields empty output. No shuffle is required.
    """
    return_type = ", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items())
    metrics = make_text_udf(
        partial(_compute_metrics, list(profiles), thresholds), return_type
    )("text")
    return docs.withColumns({name: metrics[name] for name in _METRIC_TYPES})


def jensen_shannon_distances(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Return the distance (0 to 1) of each row of counts from the reference distribution. All-zero rows get 1."""
    totals = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(totals, 1)
    q = np.asarray(reference)
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.where(totals[:, 0] > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Lu":
        return "upper"
    if category[0] in "LM":
        return "ascii_lower" if character.isascii() else "other_letter"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    if character in "!?":
        return "exclamation"
    if character in SYMBOLS:
        return "symbol"
    return "punctuation" if category[0] == "P" else "other"


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per character class."""
    code_points = np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<i4"
    )
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        CHAR_CLASSES.index(_classify_char(chr(code_point)))
        for code_point in distinct_code_points
    ]
    flat_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32) * len(CHAR_CLASSES), pc.utf8_length(texts)
    )
    flat_indices += class_lookup.astype(np.uint8)[code_points]
    return np.bincount(flat_indices, minlength=len(texts) * len(CHAR_CLASSES)).reshape(
        -1, len(CHAR_CLASSES)
    )


def _compute_class_fractions(docs: pa.RecordBatch) -> Columns:
    counts = _count_char_classes(docs["text"])
    rows_with_words = np.flatnonzero(
        counts[:, : CHAR_CLASSES.index("space")].any(axis=1)
    )
    fractions = counts[rows_with_words] / counts[rows_with_words].sum(
        axis=1, keepdims=True
    )
    return {
        "lang": docs["lang"].take(rows_with_words),
        **dict(zip(CHAR_CLASSES, fractions.T)),
    }


def _count_common_words(
    words: TokenizedTexts, common_words: Sequence[str]
) -> np.ndarray:
    """Return a count matrix with one row per text, one column per common word and a last column for all other words."""
    num_bins = len(common_words) + 1
    flat_indices = (
        words.rows * num_bins
        + (index_in(words.vocabulary, pa.array(common_words, pa.string())) % num_bins)[
            words.codes
        ]
    )
    return np.bincount(flat_indices, minlength=len(words.counts) * num_bins).reshape(
        -1, num_bins
    )


def _compute_base_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    is_duplicate = ~is_first_occurrence(
        parent_indices(list_lengths(lines)) << 32 | factorize(lines.flatten())
    )
    starts = words.window_starts(3)
    trigram_ids = factorize(words.rows[starts] << 32 | words.window_codes(3)[starts])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(pc.utf8_length(words.all).to_numpy(), words.offsets),
        "n_dup_lines": segment_sums(
            has_word & is_duplicate, lengths_to_offsets(list_lengths(lines))
        ),
        "n_repeat_words": segment_sums(
            range_mask(repeat_starts, repeat_starts + 3, len(words)), words.offsets
        ),
    }


def _compute_distance_ratios(
    counts: np.ndarray,
    reference: Sequence[float],
    threshold: float,
    num_words: np.ndarray,
) -> np.ndarray:
    """Return the distances and their ratios to the threshold, widened by twice the expected sampling divergence."""
    distances = jensen_shannon_distances(counts, reference)
    sampling_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(num_words, 1)
    )
    return np.stack(
        [distances, distances / np.sqrt(threshold**2 + 2 * sampling_divergence)]
    )


def _compute_metrics(
    profiles: Sequence[LanguageProfile], thresholds: QualityThresholds, texts: pa.Array
) -> pa.Array:
    metrics = _compute_base_metrics(texts)
    class_counts = _count_char_classes(texts)
    words = TokenizedTexts.plain(texts)
    nearest_lang = np.full(len(texts), None)
    min_ratio = np.full(len(texts), np.inf)
    distances = np.full((2, len(texts)), np.nan)
    for profile in profiles:
        char_distance, char_ratio = _compute_distance_ratios(
            class_counts,
            profile.class_shares,
            thresholds.max_char_distance,
            words.counts,
        )
        common_word_counts = _count_common_words(words, profile.words)
        word_distance, word_ratio = _compute_distance_ratios(
            common_word_counts,
            profile.word_shares,
            thresholds.max_word_distance,
            words.counts,
        )
        combined_ratio = np.hypot(char_ratio, word_ratio)
        is_closer = combined_ratio < min_ratio
        nearest_lang[is_closer], min_ratio[is_closer] = (
            profile.lang,
            combined_ratio[is_closer],
        )
        distances[:, is_closer] = char_distance[is_closer], word_distance[is_closer]

    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    metrics["n_symbols"] = class_counts[:, CHAR_CLASSES.index("symbol")]
    metrics["base_failed"] = (
        metrics["n_words"] < thresholds.min_words
    ) | too_repetitive
    metrics["kept"] = ~metrics["base_failed"] & ((min_ratio <= 1) | (not profiles))
    metrics["nearest_lang"] = pa.array(nearest_lang, pa.string())
    metrics["char_distance"], metrics["word_distance"] = (
        pa.array(values, from_pandas=True) for values in distances
    )
    return pa.StructArray.from_arrays(
        [metrics[name] for name in _METRIC_TYPES], list(_METRIC_TYPES)
    )
