"""Corpus-level word frequency statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import is_run_start
from ratemill.llm.tasks import SLICE_BYTES, Columns, map_text_batches
from ratemill.llm.words import TokenizedTexts


def word_frequencies(docs: DataFrame, group: Column) -> DataFrame:
    """Compute document frequency (`documents`) and summed relative term frequency (`shares`) per `group` and `word`.

    Words are lowercased and null groups are dropped. Counts are pre-aggregated over batches of thousands of documents.
    """
    texts_df = docs.select(group.cast("string").alias("group"), "text").filter(
        F.col("group").isNotNull()
    )
    partial_counts = map_text_batches(
        texts_df,
        _count_batch_words,
        "group string, word string, documents bigint, shares double",
        2 * SLICE_BYTES,
    )
    return partial_counts.groupBy("group", "word").agg(
        F.sum("documents").alias("documents"), F.sum("shares").alias("shares")
    )


def _count_batch_words(docs: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.plain(docs["text"])
    groups = docs["group"].dictionary_encode()
    word_doc_keys, term_counts = np.unique(
        words.codes.astype(np.int64) << 32 | words.rows, return_counts=True
    )
    doc_indices = word_doc_keys.astype(np.int32)
    word_group_keys = word_doc_keys >> 32 << 32 | groups.indices.to_numpy()[doc_indices]
    order = np.argsort(word_group_keys, kind="stable")
    is_new_key = is_run_start(word_group_keys[order])
    key_ids = np.cumsum(is_new_key) - 1
    word_group_keys = word_group_keys[order][is_new_key]
    return {
        "group": groups.dictionary.take(word_group_keys.astype(np.int32)),
        "word": words.vocabulary.take(word_group_keys >> 32),
        "documents": np.bincount(key_ids),
        "shares": np.bincount(
            key_ids, (term_counts / words.counts[doc_indices])[order]
        ),
    }
