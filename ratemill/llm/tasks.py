"""Helpers for running vectorized Arrow and NumPy code in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise, repeat
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ratemill.llm.arrays import is_run_start, lengths_to_offsets

# Target amount of text to process at once. Documents are never split, so a large one produces an oversized slice.
SLICE_BYTES = 4 * 2**20

# Maximum number of distinct words whose results are cached per worker.
WORD_CACHE_SIZE = 2**20

Columns = Mapping[str, Any]
Built = TypeVar("Built")


def utf8_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices with a total size of about `limit` each. Empty input yields one empty slice."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(sizes)])
    ]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(DataType.fromDDL(schema))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and optional extra columns. `func` receives slices of sanitized text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        slices = slice_by_size(utf8_byte_lengths(texts))
        results = (
            func(texts[row_slice], *(array[row_slice] for array in extra_arrays))
            for row_slice in slices
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return lambda text, *extra_cols: F.arrow_udf(run, return_type)(
        sanitize_text(text), *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_func: Callable[[pa.RecordBatch], np.ndarray] | None = None,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Map each record batch to any number of output rows. If `size_func` is given, slice batches by row size first."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in (
                slice_by_size(size_func(batch), limit) if size_func else [slice(None)]
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(run, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_batches`, but sanitize the `text` column first and slice batches by its byte length."""
    sanitized_df = df.withColumn("text", sanitize_text("text"))
    return map_batches(
        sanitized_df,
        func,
        schema,
        lambda batch: utf8_byte_lengths(batch["text"]),
        limit,
    )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *factory_args: Any
) -> Callable[[], Built]:
    """Broadcast fixed-size data and return a getter that builds an object from it once per Python worker, not per task."""
    broadcast = spark.sparkContext.broadcast({"data": factory_args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


class WordCache:
    """Memoizes an expensive function over words, evaluating it once per distinct word.

    The first `limit` distinct words are cached across calls, which works well because frequent words tend to appear
    early. Results never depend on the cache contents.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], limit: int = WORD_CACHE_SIZE
    ):
        self._compute, self._limit = func, limit
        self._places: dict[bytes, int] = {}
        self._results = func(pa.array([], pa.string()))

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        num_cached = len(self._places)
        distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        result_indices = np.fromiter(
            map(self._places.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = num_cached + np.arange(len(misses))
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary.take(misses))]
        )
        self._places.update(zip(distinct_words[misses], range(num_cached, self._limit)))
        self._results = results[: self._limit]
        return results.take(result_indices).take(encoded.indices)
