"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping by connected components.

Exact duplicates are first reduced to one original. `pigeonhole` then assigns the originals to inverted lists so that
similar texts share a list. Each probed list has a pivot, its text with the highest probe cost, and all lists with the
same pivot form a neighbourhood. Candidate pairs are never enumerated. Instead, each neighbourhood is partitioned into
tiles of bounded size, and each tile is verified by matrix multiplication over the actual shingles.

To find groups, each text is first compared with a single pivot, which resolves a large group of near duplicates in
linear time. A second pass builds tiles only for texts that are not yet in their pivot's component.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import distinct, list_lengths, lengths_to_offsets, segment_sums
from ratemill.llm.corpus import (
    wrap_documents,
    select_id_and_text,
    materialize_and_free_shuffle,
)
from ratemill.llm.pigeonhole import build_candidate_lists, shingle_starts
from ratemill.llm.shards import SHARD_BYTES, Shards
from ratemill.llm.tasks import Columns, utf8_byte_lengths, map_batches, sanitize_text
from ratemill.llm.words import TokenizedTexts
from ratemill.operators.graphs import connected_components
from ratemill.operators.skew import salted_join

# Fixed overhead added to each text's byte size when sizing tiles. It bounds the number of very short texts per tile.
_TEXT_WEIGHT = 1024
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are compared in full after ASCII lowercasing. A text with fewer than `width` words has a single shingle. Null
    text and text without words have no shingles and are never linked; neither are rows with a null id. Rows with the
    same id count as one document, which can be linked through any of its texts. Other columns are ignored, and empty
    input returns empty output. `shard_bytes` and `tile_bytes` bound task memory and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    shard_bytes: int = SHARD_BYTES
    tile_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and not above 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        shingle_sets, components = self._components(docs)
        joined = shingle_sets.join(components, "doc_id", "left")
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, with all columns unchanged.

        Rows with the same id and text are deduplicated. All rows with a null id are kept.
        """
        duplicates = self._components(docs)[1].filter("doc_id <> component")
        representatives = (
            wrap_documents(docs)
            .filter("doc_id IS NOT NULL")
            .join(duplicates, "doc_id", "left_anti")
        )
        ranked = representatives.selectExpr(
            "doc",
            "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY doc_id) AS copy",
        )
        return (
            ranked.filter("copy = 1")
            .select("doc.*")
            .union(docs.filter(F.col("doc_id").isNull()))
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct texts (`left_id` < `right_id`) and exact duplicates (`doc_id`, `original`).

        Pairs refer to originals, the smallest id for each text. Unlike `groups`, the output has one row per pair, so
        it grows quadratically with the size of a near-duplicate group.
        """
        _, exact_duplicates, texts = self._candidates(docs)
        members = _explode_members(
            texts.withColumn("component", F.col("doc_id"))
        ).withColumnRenamed("probes", "leads")
        return (
            self._verify(members, texts, every_link=True)
            .distinct()
            .toDF("left_id", "right_id"),
            exact_duplicates,
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's shingle set size, the exact duplicates, and the candidate texts with `neighbourhoods`."""
        shingle_sets = materialize_and_free_shuffle(
            build_candidate_lists(
                Shards(docs, self.shard_bytes), self.width, self._fraction
            )
        )
        linkable = shingle_sets.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_value_aggs = [
            F.first(name).alias(name) for name in ("cost", "listed", "probed")
        ]
        originals = materialize_and_free_shuffle(
            linkable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *first_value_aggs
            )
        )
        original_ids = originals.selectExpr("digest", "doc_id AS original")
        doc_to_original = salted_join(
            linkable.select("digest", "doc_id"), original_ids, ["digest"], ["doc_id"]
        )

        texts = (
            select_id_and_text(docs)
            .filter("text IS NOT NULL")
            .join(
                materialize_and_free_shuffle(_build_neighbourhoods(originals)), "doc_id"
            )
        )
        texts = texts.dropDuplicates(["doc_id", "text_hash"]).withColumn(
            "text", sanitize_text("text")
        )
        texts = texts.withColumn("weight", F.octet_length("text") + _TEXT_WEIGHT)
        return (
            shingle_sets,
            doc_to_original.filter("doc_id <> original").select("doc_id", "original"),
            materialize_and_free_shuffle(texts),
        )

    def _components(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        shingle_sets, exact_duplicates, texts = self._candidates(docs)
        initial_components = connected_components(
            self._verify(_assign_stars(texts), texts)
        ).withColumnRenamed("node", "doc_id")
        remaining_edges = self._verify(
            _find_unresolved_neighbourhoods(texts, initial_components), texts
        )
        return shingle_sets, connected_components(
            remaining_edges.union(initial_components).union(exact_duplicates)
        ).withColumnRenamed("node", "doc_id")

    def _verify(
        self, members: DataFrame, texts: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Compare each query member (`leads`) with its whole neighbourhood and return the edges between components."""
        width, threshold = self.width, self._fraction

        def find_edges(tiles: pa.RecordBatch) -> Columns:
            return _link_tiles(tiles["members"], width, threshold, every_link)

        def get_tile_sizes(tiles: pa.RecordBatch) -> np.ndarray:
            tile_members = tiles["members"]
            return segment_sums(
                utf8_byte_lengths(tile_members.flatten().field("text")),
                lengths_to_offsets(list_lengths(tile_members)),
            )

        return map_batches(
            _build_tiles(members, texts, self.tile_bytes),
            find_edges,
            "src bigint, dst bigint",
            get_tile_sizes,
        )


def _build_neighbourhoods(originals: DataFrame) -> DataFrame:
    """Collect each document's pivots, with the number of `lists` shared with each and whether it `probes` any of them."""
    explode_lists_expr = "posexplode(concat(probed, listed)) AS (at, list)"
    postings = originals.selectExpr(
        "doc_id", "cost", "size(probed) AS probed", explode_lists_expr
    )
    postings = postings.selectExpr("list", "doc_id", "cost", "at < probed AS probes")
    highest_cost_doc = F.min_by("doc_id", F.struct(-F.col("cost"), "doc_id"))
    list_pivots = (
        postings.filter("cost > 0")
        .groupBy("list")
        .agg(F.when(F.max("probes"), highest_cost_doc).alias("pivot"))
    )
    joined = salted_join(
        postings, list_pivots.filter("pivot IS NOT NULL"), ["list"], ["doc_id"]
    )
    members = joined.groupBy("pivot", "doc_id").agg(
        F.count("*").alias("lists"), F.max("probes").alias("probes")
    )
    return members.groupBy("doc_id").agg(
        F.collect_list(F.struct("lists", "pivot", "probes")).alias("neighbourhoods")
    )


def _explode_members(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", "component", "weight", F.inline("neighbourhoods"))


def _assign_stars(texts: DataFrame) -> DataFrame:
    """Assign each probing text to the pivot it shares the most lists with. Only pivots are query members (`leads`)."""
    closest_pivot_expr = (
        "array_max(filter(neighbourhoods, each -> each.pivot <> doc_id)).pivot"
    )
    assigned_pivot_expr = (
        f"IF(array_max(neighbourhoods.probes), {closest_pivot_expr}, NULL)"
    )
    self_pivot_expr = "IF(array_contains(neighbourhoods.pivot, doc_id), doc_id, NULL)"
    roles_expr = f"stack(2, {assigned_pivot_expr}, false, {self_pivot_expr}, true) AS (pivot, leads)"
    return texts.selectExpr(
        "doc_id", "doc_id AS component", "weight", roles_expr
    ).filter("pivot IS NOT NULL")


def _find_unresolved_neighbourhoods(
    texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of neighbourhoods that still span multiple components.

    Any missing edge has an endpoint that probes and an endpoint outside the pivot's component, so the smaller of those
    two sets is used as the query side (`leads`).
    """
    texts = texts.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    members = materialize_and_free_shuffle(_explode_members(texts))
    component_stats = members.groupBy("pivot", "component").agg(
        F.count("*").alias("size"),
        F.count_if("probes").alias("probers"),
        F.expr("max(doc_id = pivot) AS is_core"),
    )
    pivot_stats = component_stats.groupBy("pivot").agg(
        F.expr("max(IF(is_core, component, NULL)) AS core"),
        F.expr("sum(IF(is_core, 0, size)) AS strays"),
        F.sum("probers").alias("probers"),
    )
    joined = salted_join(
        members, pivot_stats.filter("strays > 0"), ["pivot"], ["doc_id"]
    )
    is_query_expr = "IF(strays < probers, component <> core, probes) AS leads"
    return materialize_and_free_shuffle(
        joined.selectExpr("pivot", "doc_id", "component", "weight", is_query_expr)
    )


def _build_tiles(members: DataFrame, texts: DataFrame, tile_bytes: int) -> DataFrame:
    """Partition each neighbourhood into a grid of tiles, hashing query members to rows and all members to columns."""
    grids = members.groupBy("pivot").agg(
        F.count("*").alias("size"),
        F.ceil(F.expr("sum(IF(leads, weight, 0))") / tile_bytes).alias("height"),
        F.ceil(F.sum("weight") / tile_bytes).alias("breadth"),
    )
    with_coords = salted_join(
        members, grids.filter("height > 0 AND size > 1"), ["pivot"], ["doc_id"]
    ).withColumns(
        {
            "y": F.expr("pmod(xxhash64(doc_id, 0), height)"),
            "x": F.expr("pmod(xxhash64(doc_id, 1), breadth)"),
        }
    )
    column_tiles_expr = "sequence(x, height * breadth - 1, breadth)"
    row_tiles_expr = "IF(leads, sequence(y * breadth, (y + 1) * breadth - 1), array())"
    # Join the text before replicating rows to tiles, so it is joined only once per neighbourhood.
    with_text = with_coords.join(texts.select("doc_id", "text"), "doc_id")
    replicated = with_text.withColumn(
        "tile", F.expr(f"explode(array_union({column_tiles_expr}, {row_tiles_expr}))")
    )
    member = F.struct(
        "component", F.expr("leads AND tile DIV breadth = y").alias("leads"), "text"
    )
    return (
        replicated.groupBy("pivot", "tile")
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _link_tiles(
    tiles: pa.Array, width: int, threshold: Fraction, every_link: bool
) -> Columns:
    """Return the similarity edges in each tile: all of them if `every_link` is set, otherwise a spanning forest."""
    members = tiles.flatten()
    components = members.field("component").to_numpy()
    is_query = members.field("leads").to_numpy(zero_copy_only=False)
    words = TokenizedTexts(pc.ascii_lower(members.field("text")))
    starts = shingle_starts(words, width)
    packed_keys = distinct(words.rows[starts] << 32 | words.window_codes(width)[starts])
    member_indices = packed_keys >> 32
    shingles = packed_keys.astype(np.int32)
    member_offsets = lengths_to_offsets(list_lengths(tiles))
    shingle_offsets = np.searchsorted(member_indices, member_offsets)
    edges = [np.zeros((2, 0), np.int64)]
    for member_start, member_end, start, end in zip(
        member_offsets, member_offsets[1:], shingle_offsets, shingle_offsets[1:]
    ):
        pairs = _find_similar_pairs(
            member_indices[start:end] - member_start,
            shingles[start:end],
            is_query[member_start:member_end],
            threshold,
        )
        pairs = np.sort(
            components[
                member_start
                + (
                    pairs
                    if every_link
                    else _spanning_edges(pairs, member_end - member_start)
                )
            ],
            axis=0,
        )
        edges.append(pairs[:, pairs[0] != pairs[1]])
    return dict(zip(("src", "dst"), np.concatenate(edges, axis=1)))


def _find_similar_pairs(
    member_indices: np.ndarray,
    shingles: np.ndarray,
    is_query: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the (query member, any member) index pairs that meet the Jaccard threshold, as a 2 x N array."""
    set_sizes = np.bincount(member_indices, minlength=len(is_query))
    query_indices = np.flatnonzero(is_query)
    _, columns, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (counts > 1) & (
        np.bincount(columns[is_query[member_indices]], minlength=len(counts)) > 0
    )
    member_indices = member_indices[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    overlaps = np.zeros((len(query_indices), len(is_query)), np.int32)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        in_block = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        matrix = np.zeros(
            (len(is_query), columns[in_block].max() - start + 1), np.float32
        )
        matrix[member_indices[in_block], columns[in_block] - start] = 1
        overlaps += (matrix[query_indices] @ matrix.T).astype(np.int32)
    numerator = threshold.numerator
    denominator = threshold.denominator
    margin = overlaps * np.int64(denominator + numerator)
    margin -= numerator * set_sizes
    left, right = np.nonzero(
        (margin >= numerator * set_sizes[query_indices, None]) & (overlaps > 0)
    )
    return np.stack([query_indices[left], right], dtype=np.int32)


def _spanning_edges(pairs: np.ndarray, n_members: int) -> np.ndarray:
    """Pair each member with the lowest member index in its connected component, using union-find."""
    roots = np.arange(n_members, dtype=np.int32)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return np.stack([roots, np.arange(n_members)])
