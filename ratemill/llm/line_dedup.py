"""Line-level deduplication of boilerplate shared by many documents, such as menus and licence notices.

Only line hashes are sorted. To avoid skew they are range-partitioned by hash, document and position, so a line found in
a third of all documents spans many partitions instead of one. The sorted rows are streamed, and the first document in
each run of equal hashes keeps the line. The result is a compressed bitmap for each document that has lines to drop.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    is_run_start,
    factorize,
    flatten_lists,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from ratemill.llm.corpus import (
    wrap_documents,
    select_id_and_text,
    materialize_and_free_shuffle,
    unwrap_documents,
)
from ratemill.llm.tasks import Columns, map_batches, map_text_batches, make_text_udf

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_LINE_COLUMNS = ("doc_id", "text_hash", "n_lines", "position")
_LINE_HASH_SCHEMA = (
    "line_hash binary, doc_id bigint, text_hash bigint, n_lines int, position int"
)
_RUNS_SCHEMA = """
    line_hash binary, first_doc bigint, last_doc bigint, documents bigint, is_cut boolean,
    lines array<struct<doc_id: bigint, text_hash: bigint, n_lines: int, position: int>>
"""


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps`, keeping the input columns. Null text stays null."""
    return unwrap_documents(
        _compute_edits(docs, min_chars, min_documents), F.col("edit.text")
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Like `drop_common_lines`, but also add or replace `n_lines` (the original line count) and `n_dropped`."""
    edit = F.col("edit")
    return unwrap_documents(
        _compute_edits(docs, min_chars, min_documents),
        edit.text,
        n_lines=edit.n_lines,
        n_dropped=edit.n_dropped,
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and a `keep` bitmap for each document that has lines to drop.

    The bitmap is DEFLATE-compressed and has one bit per line. Texts of any length are split on line feeds; null or
    empty text counts as one empty line. A line's deduplication key is the line trimmed of ASCII whitespace and
    ASCII-lowercased, compared by its 128-bit hash. A key of at least `min_chars` code points that appears in at least
    `min_documents` documents is kept only in the document with the largest id, which retains all its occurrences.

    Rows with the same id count as one document, and duplicate rows share a bitmap. Rows with a null id are not counted
    and keep all their lines. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    docs_with_id = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    line_hashes = materialize_and_free_shuffle(
        map_text_batches(
            docs_with_id, partial(_hash_lines, min_chars), _LINE_HASH_SCHEMA
        )
    )
    sort_keys = ["line_hash", F.desc("doc_id"), "position"]
    sorted_hashes = line_hashes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    runs = map_batches(
        sorted_hashes, partial(_find_hash_runs, min_documents), _RUNS_SCHEMA
    )
    runs = materialize_and_free_shuffle(
        runs.withColumn("run", F.monotonically_increasing_id())
    )

    split_runs = runs.filter("is_cut")
    merged_runs = split_runs.select("run", "lines").join(
        _merge_split_runs(split_runs).filter(F.col("documents") >= min_documents), "run"
    )
    common_lines = (
        runs.filter("NOT is_cut")
        .select("first_doc", "lines")
        .unionByName(merged_runs.select("first_doc", "lines"))
    )
    dropped_lines = common_lines.select("first_doc", F.inline("lines")).filter(
        "doc_id <> first_doc"
    )
    dropped_by_doc = dropped_lines.groupBy("doc_id", "text_hash", "n_lines").agg(
        F.collect_set("position").alias("dropped")
    )
    return map_batches(
        dropped_by_doc,
        _compress_bitmaps,
        "doc_id bigint, text_hash bigint, keep binary",
    )


def _compute_edits(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    joined = wrap_documents(docs).join(
        build_keep_bitmaps(docs, min_chars, min_documents),
        ["doc_id", "text_hash"],
        "left",
    )
    apply_bitmaps_udf = make_text_udf(
        _apply_bitmaps, "struct<text: string, n_lines: bigint, n_dropped: bigint>"
    )
    return joined.select("doc", apply_bitmaps_udf("doc.text", "keep").alias("edit"))


def _hash_lines(min_chars: int, docs: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(docs["text"], "\n")
    line_counts = list_lengths(lines)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    long_line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    doc_indices = parent_indices(line_counts)[long_line_indices]
    return {
        "line_hash": list(
            map(
                xxhash.xxh3_128_digest,
                keys.take(long_line_indices).cast(pa.binary()).to_numpy(False),
            )
        ),
        "doc_id": docs["doc_id"].take(doc_indices),
        "text_hash": docs["text_hash"].take(doc_indices),
        "n_lines": line_counts[doc_indices],
        "position": long_line_indices - lengths_to_offsets(line_counts)[doc_indices],
    }


def _find_hash_runs(min_documents: int, lines: pa.RecordBatch) -> Columns:
    """Return the runs of equal hashes that span at least `min_documents` documents or touch a batch boundary.

    Boundary runs are flagged `is_cut` because they may continue in another batch.
    """
    doc_ids = lines["doc_id"].to_numpy()
    run_start_mask = is_run_start(factorize(lines["line_hash"]))
    offsets = np.append(np.flatnonzero(run_start_mask), len(lines))
    doc_counts = segment_sums(run_start_mask | is_run_start(doc_ids), offsets)
    is_boundary = (offsets[:-1] == 0) | (offsets[1:] == len(lines))
    run_indices = np.flatnonzero(is_boundary | (doc_counts >= min_documents))
    return {
        "line_hash": lines["line_hash"].take(offsets[run_indices]),
        "first_doc": doc_ids[offsets[run_indices]],
        "last_doc": doc_ids[offsets[run_indices + 1] - 1],
        "documents": doc_counts[run_indices],
        "is_cut": is_boundary[run_indices],
        "lines": to_list_array(
            lines.select(_LINE_COLUMNS).to_struct_array(), offsets
        ).take(run_indices),
    }


def _merge_split_runs(split_runs: DataFrame) -> DataFrame:
    """For each fragment of a run split across batches, return the full run's first document and document count."""
    hash_window = Window.partitionBy("line_hash")
    prev_last_doc = F.lag("last_doc").over(
        hash_window.orderBy(F.desc("first_doc"), F.desc("last_doc"))
    )
    with_counts = split_runs.withColumn(
        "new",
        F.col("documents") - prev_last_doc.eqNullSafe(F.col("first_doc")).cast("int"),
    )
    first_doc = F.max("first_doc").over(hash_window)
    doc_count = F.sum("new").over(hash_window)
    return with_counts.select(
        "run", first_doc.alias("first_doc"), doc_count.alias("documents")
    )


def _compress_bitmaps(docs: pa.RecordBatch) -> Columns:
    bitmaps = []
    positions_by_doc = np.split(
        flatten_lists(docs["dropped"]),
        lengths_to_offsets(list_lengths(docs["dropped"]))[1:-1],
    )
    for n_lines, dropped_positions in zip(
        docs["n_lines"].to_pylist(), positions_by_doc
    ):
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped_positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS))
    return {"doc_id": docs["doc_id"], "text_hash": docs["text_hash"], "keep": bitmaps}


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    line_counts = list_lengths(lines)
    offsets = lengths_to_offsets(line_counts)
    keep_mask = np.ones(offsets[-1], bool)
    for row, bitmap in enumerate(bitmaps.to_pylist()):
        if bitmap is not None:
            bits = np.frombuffer(
                zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8
            )
            keep_mask[offsets[row] : offsets[row + 1]] = np.unpackbits(
                bits, count=line_counts[row]
            )
    kept_counts = segment_sums(keep_mask, offsets)
    text = pc.binary_join(
        to_list_array(
            lines.flatten().filter(keep_mask), lengths_to_offsets(kept_counts)
        ),
        "\n",
    )
    return pa.StructArray.from_arrays(
        [text, line_counts, line_counts - kept_counts], ["text", "n_lines", "n_dropped"]
    )
