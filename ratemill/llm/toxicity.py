"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every word window of a document is
compressed with both. A window is a hit if the toxic dictionary compresses it to a small size, and smaller than the
ordinary one does. Both thresholds, and the mapping from hit count to probability, are calibrated by cross-validation.

Labels are document-level, but most of a toxic document is ordinary text. Training therefore selects dictionary entries
contrastively: the toxic dictionary gets the windows that occur in many distinct toxic contexts and rarely elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    factorize,
    flatten_lists,
    is_first_occurrence,
    to_list_array,
    splitmix64,
    segment_sums,
)
from ratemill.llm.corpus import select_id_and_text, materialize_and_free_shuffle
from ratemill.llm.selection import deterministic_sample, top_n_by_size
from ratemill.llm.tasks import (
    Columns,
    WordCache,
    ddl_to_arrow_schema,
    map_text_batches,
    broadcast_per_worker,
    make_text_udf,
)
from ratemill.llm.words import TokenizedTexts

MAX_EXAMPLES = 20_000
WINDOW_WORDS = 1
DICTIONARY_WINDOWS = 8_000
DEFAULT_SCORE_THRESHOLD = 0.7
NUM_FOLDS = 4

# Minimum log-likelihood ratio, in nats, for a window to enter the toxic dictionary. The ratio compares the hypothesis
# that TOXIC_SHARE of the documents containing the window are toxic with the hypothesis that it is uninformative.
MIN_LOG_LIKELIHOOD_RATIO = 7.5
TOXIC_SHARE = 0.9

# Calibration grid of (maximum compressed bytes with the toxic dictionary, minimum bytes saved) per window. The first
# candidate whose loss is within MARGIN nats of the best is selected.
THRESHOLD_GRID = tuple(product((3, 4, 5, 6, 8, 12, 16, math.inf), (1, 2, 3, 4, 6)))
MARGIN = 2.0

# Delimiters make a full match cheaper than a partial one. Padding is needed as zstandard skips matches at end of input.
_WINDOW_TEMPLATE = b"[[[%b]]]"
_PADDING = b"\x00" * 24
_MAX_ENTRY_BYTES = 256
_RIDGE_PENALTY = 0.03
_WINDOW_COUNTS_SCHEMA = "window string, fold bigint, toxic bigint, ordinary bigint, toxic_contexts bigint, ordinary_contexts bigint"
_MODEL_SCHEMA = """
    dictionaries struct<toxic: binary, ordinary: binary>, window_words int, most_bytes double, fewest_saved int,
    weights array<double>
"""


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, hit thresholds, and logistic regression weights that map hit counts to probabilities."""

    dictionaries: CompressionDictionaries
    window_words: int
    most_bytes: float
    fewest_saved: int
    weights: tuple[float, ...]

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using all its windows. Null or empty text scores low."""
        get_scorer = broadcast_per_worker(
            spark,
            _build_compression_scorer,
            self.dictionaries.toxic,
            self.dictionaries.ordinary,
        )

        def score(texts: pa.Array) -> pa.Array:
            hits, window_counts = _count_hits(
                texts,
                self.window_words,
                get_scorer(),
                [(self.most_bytes, self.fewest_saved)],
            )
            return pa.array(
                _sigmoid(
                    (_build_features(hits[:, 0], window_counts) * self.weights).sum(
                        axis=1
                    )
                )
            )

        return make_text_udf(score, "double")(text)


def is_held_out() -> Column:
    """Return true for the deterministic third of ids held out for evaluation, and false for a null id."""
    return F.expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    window_words: int = WINDOW_WORDS,
) -> ToxicityModel:
    """Train on at most `max_examples` labelled documents, sampled by id hash. Features come from the text only.

    `labels` has `doc_id` and `toxic` (0 or 1). Null and unmatched labels are ignored, conflicting labels resolve to 1,
    and duplicate rows count once. If only one class is present, every text scores roughly the training base rate, or
    0.5 if there are no examples. Short windows work best for abuse that is scattered across long texts.
    """
    texts_df = select_id_and_text(docs)
    deduped_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = deterministic_sample(
        materialize_and_free_shuffle(
            deduped_labels.join(texts_df, "doc_id", "left_semi")
        ),
        "doc_id",
        max_examples,
    )
    examples = texts_df.join(F.broadcast(sampled_labels), "doc_id").distinct()
    examples = materialize_and_free_shuffle(
        examples.select(
            F.pmod("text_hash", F.lit(NUM_FOLDS)).alias("fold"), "toxic", "text"
        )
    )
    *fold_dicts, final_dicts = _train_dictionaries(examples, window_words)

    scorer_getters = [
        broadcast_per_worker(
            docs.sparkSession, _build_compression_scorer, dicts.toxic, dicts.ordinary
        )
        for dicts in fold_dicts
    ]
    out_of_fold = map_text_batches(
        examples,
        partial(_count_out_of_fold_hits, window_words, scorer_getters),
        "toxic int, windows bigint, hits array<bigint>",
    )
    out_of_fold = out_of_fold.orderBy(out_of_fold.columns).limit(max_examples).toArrow()
    toxic = out_of_fold["toxic"].to_numpy()
    window_counts = out_of_fold["windows"].to_numpy()
    hits_by_threshold = (
        flatten_lists(out_of_fold["hits"]).reshape(-1, len(THRESHOLD_GRID)).T
    )
    losses, weights = zip(
        *(
            _fit_logistic(_build_features(hits, window_counts), toxic)
            for hits in hits_by_threshold
        )
    )
    best_index = next(
        index for index, loss in enumerate(losses) if loss <= min(losses) + MARGIN
    )
    return ToxicityModel(
        final_dicts,
        window_words,
        *THRESHOLD_GRID[best_index],
        tuple(weights[best_index].tolist()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, computed from each row's text without a shuffle. Empty input gives empty output."""
    return docs.withColumn("score", model.score(docs.sparkSession, "text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model as a new single-row Parquet table, so that later jobs can score texts without labels."""
    spark.createDataFrame(
        pa.Table.from_pylist([asdict(model)], ddl_to_arrow_schema(_MODEL_SCHEMA))
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save_model`."""
    dictionaries, *params, weights = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    return ToxicityModel(
        CompressionDictionaries(*map(bytes, dictionaries)), *params, tuple(weights)
    )


def _train_dictionaries(
    examples: DataFrame, window_words: int
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair trained on all folds."""
    total_count, toxic_count = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = min((toxic_count + 1) / (total_count + 2), 0.5)
    counts_df = map_text_batches(
        examples, partial(_count_windows, window_words), _WINDOW_COUNTS_SCHEMA
    )
    counts_df = counts_df.filter(F.octet_length("window") <= _MAX_ENTRY_BYTES)
    fold_llrs = [
        _log_likelihood_ratio(F.col("fold") != fold, base_rate)
        for fold in range(NUM_FOLDS + 1)
    ]
    window_stats = counts_df.groupBy("window").agg(
        F.array(*fold_llrs).alias("evidence"), F.sum("ordinary").alias("ordinary")
    )
    window_stats = materialize_and_free_shuffle(window_stats)

    max_llr = F.array_max("evidence")
    top_toxic = top_n_by_size(
        window_stats.filter(max_llr >= MIN_LOG_LIKELIHOOD_RATIO),
        max_llr,
        DICTIONARY_WINDOWS,
        "window",
    ).collect()
    top_ordinary = top_n_by_size(
        window_stats, F.col("ordinary"), DICTIONARY_WINDOWS, "window"
    ).collect()
    return [
        CompressionDictionaries(
            _build_dictionary_content(
                [
                    row.window
                    for row in top_toxic
                    if row.evidence[fold] >= MIN_LOG_LIKELIHOOD_RATIO
                ]
            ),
            _build_dictionary_content(
                [
                    row.window
                    for row in top_ordinary
                    if row.evidence[fold] < MIN_LOG_LIKELIHOOD_RATIO
                ]
            ),
        )
        for fold in range(NUM_FOLDS + 1)
    ]


def _log_likelihood_ratio(is_training_row: Column, base_rate: float) -> Column:
    """Compute a window's log-likelihood ratio, counting it once per preceding word so duplicates add no evidence."""

    def training_value(name: str) -> Column:
        return F.when(is_training_row, F.col(name)).otherwise(0)

    toxic, ordinary = (
        F.bit_count(F.bit_or(training_value(f"{name}_contexts")))
        for name in ("toxic", "ordinary")
    )
    # A frequent window saturates both bitmasks, so use the ratio of document counts to separate the classes.
    ordinary = F.greatest(
        ordinary,
        toxic
        * F.sum(training_value("ordinary"))
        / F.greatest(F.sum(training_value("toxic")), F.lit(1)),
    )
    return toxic * math.log(TOXIC_SHARE / base_rate) - ordinary * math.log(
        (1 - base_rate) / (1 - TOXIC_SHARE)
    )


def _build_dictionary_content(windows: Sequence[str]) -> bytes:
    """Concatenate the windows in reverse, so the top-ranked one comes last, where a match is cheapest to encode."""
    return (
        b"\x01" * 16
        + b"".join(_WINDOW_TEMPLATE % window.encode() for window in reversed(windows))
        + b"\x01" * 16
    )


def _sliding_windows(words: TokenizedTexts, width: int) -> pa.Array:
    """Return the window of up to `width` words that starts at each word."""
    starts = np.arange(len(words))
    return (
        words.all
        if width == 1
        else words.joined(starts, starts + np.minimum(words.remaining, width))
    )


def _count_windows(width: int, examples: pa.RecordBatch) -> Columns:
    """Count toxic and ordinary documents per window and fold, and hash the preceding words into 64-bit masks."""
    words = TokenizedTexts.plain(examples["text"])
    windows = _sliding_windows(words, width)
    codes = factorize(windows)
    indices = np.flatnonzero(is_first_occurrence(words.rows << 32 | codes))
    folds, toxic = (
        examples[name].to_numpy()[words.rows[indices]] for name in ("fold", "toxic")
    )
    group_ids = factorize(codes[indices] * NUM_FOLDS + folds)
    is_first = is_first_occurrence(group_ids)
    previous_hashes = np.where(
        words.positions[indices] > 0, words.hashes[indices - 1], 0
    )
    context_bits = np.uint64(1) << (splitmix64(previous_hashes) >> 58)
    columns = {"window": windows.take(indices[is_first]), "fold": folds[is_first]}
    for name, in_class in (("toxic", toxic == 1), ("ordinary", toxic != 1)):
        context_masks = np.zeros(is_first.sum(), np.uint64)
        np.bitwise_or.at(context_masks, group_ids[in_class], context_bits[in_class])
        columns[name] = np.bincount(group_ids[in_class], minlength=len(context_masks))
        columns[f"{name}_contexts"] = context_masks.view(np.int64)
    return columns


def _build_compression_scorer(toxic: bytes, ordinary: bytes) -> WordCache:
    """Build a cached scorer that returns each window's compressed size in bytes under both dictionaries."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=5,
        search_log=6,
        hash_log=16,
        chain_log=18,
        window_log=22,
    )
    compressors = {}
    for name, content in (("toxic", toxic), ("ordinary", ordinary)):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors[name] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress

    def compute_sizes(windows: pa.Array) -> pa.Array:
        payloads = [
            _WINDOW_TEMPLATE % window + _PADDING
            for window in windows.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
        sizes = [
            np.fromiter(map(len, map(compress, payloads)), np.int32)
            - len(compress(_PADDING))
            for compress in compressors.values()
        ]
        return pa.StructArray.from_arrays(sizes, list(compressors))

    return WordCache(compute_sizes)


def _count_hits(
    texts: pa.Array,
    width: int,
    scorer: WordCache,
    thresholds: Sequence[tuple[float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxic window count for every threshold pair, and its total window count."""
    words = TokenizedTexts.plain(texts)
    toxic_sizes, ordinary_sizes = (
        sizes.to_numpy() for sizes in scorer(_sliding_windows(words, width)).flatten()
    )
    hits = [
        segment_sums(
            (toxic_sizes <= max_bytes) & (ordinary_sizes - toxic_sizes >= min_saved),
            words.offsets,
        )
        for max_bytes, min_saved in thresholds
    ]
    return np.stack(hits, axis=1), words.counts


def _count_out_of_fold_hits(
    width: int, scorer_getters: Sequence, examples: pa.RecordBatch
) -> Columns:
    """Count each example's hits using the dictionaries trained without its fold."""
    hits = np.zeros((len(examples), len(THRESHOLD_GRID)), np.int64)
    window_counts = np.zeros(len(examples), np.int64)
    for fold, get_scorer in enumerate(scorer_getters):
        row_indices = np.flatnonzero(examples["fold"].to_numpy() == fold)
        hits[row_indices], window_counts[row_indices] = _count_hits(
            examples["text"].take(row_indices), width, get_scorer(), THRESHOLD_GRID
        )
    offsets = np.arange(len(examples) + 1) * len(THRESHOLD_GRID)
    return {
        "toxic": examples["toxic"],
        "windows": window_counts,
        "hits": to_list_array(hits.ravel(), offsets),
    }


def _build_features(hits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length applies only to texts with hits, as long texts get more hits by chance."""
    length_feature = (hits >= 1) * np.log1p(window_counts) / 10
    return np.stack(
        [np.ones(len(hits)), hits >= 1, hits >= 2, np.log1p(hits), length_feature],
        axis=1,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression by Newton's method with step halving. Return the penalised loss and weights."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + _RIDGE_PENALTY * (weights @ weights) / 2

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        )
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < 1e-8:
            return loss(weights), weights
