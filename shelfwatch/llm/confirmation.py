"""Exact Jaccard verification within candidate neighbourhoods, using the full shingle sets.

A small neighbourhood forms one tile, whose sets are compared pairwise. In a large one, each member
is first compared with the most representative member, the pivot. Members that match it
(``settled``) are already connected, so a near-duplicate cluster costs one comparison per member.
Unmatched members are compared with all the others block by block, in bounded tiles spread across
tasks. If many are unmatched, ``prefix_filter`` first splits the neighbourhood into the groups that
could contain an edge.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import iter_key_runs, rebatch_by_key
from shelfwatch.llm.links import EDGE_SCHEMA, build_spanning_edges
from shelfwatch.llm.prefix_filter import group_by_prefix
from shelfwatch.llm.words import Ragged
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize, materialize_with_metrics

MIN_BLOCK_DOCS = 100
MAX_BLOCK_DOCS = 1_000
MAX_BLOCK_SHINGLES = 500_000
_PREFERRED_BLOCKS = 20
_MAX_SPARSE_FREQUENCY = 16
_MAX_MATRIX_CELLS = 1 << 21

# Up to this many unmatched members in total, comparing directly is faster than splitting first.
MAX_UNSPLIT_DOCS = 20_000


def find_verified_edges(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges with the same connected components as the members' exact similarity graph.

    ``shingle_sets`` is a materialized table of ``neighbourhood``, ``doc``, the signature's
    ``token_bits``, ``n_shingles`` and ``shingles`` (distinct 64-bit hashes packed as bytes).
    """
    large_neighbourhoods, metrics = materialize_with_metrics(
        _find_large_neighbourhoods(shingle_sets), count="count(*)"
    )
    small_neighbourhoods = shingle_sets.join(
        large_neighbourhoods, "neighbourhood", "anti"
    )
    tiles = small_neighbourhoods.select(
        F.xxhash64("neighbourhood").alias("tile"), "doc", "shingles"
    )
    if not metrics["count"]:
        return _compare(tiles, threshold)

    pivots = materialize(
        shingle_sets.join(
            large_neighbourhoods.select(F.col("pivot").alias("doc")), "doc", "semi"
        )
        .groupBy("neighbourhood")
        .agg(F.min("doc").alias("other"), F.min("shingles").alias("pivot_shingles"))
    )
    pivot_results, metrics = materialize_with_metrics(
        shingle_sets.join(pivots, "neighbourhood")
        .withColumn(
            "settled", _make_similarity_udf(threshold)("shingles", "pivot_shingles")
        )
        .drop("pivot_shingles"),
        unsettled="count_if(not settled)",
    )
    pivot_edges = pivot_results.filter("settled").select("doc", "other")
    if metrics["unsettled"]:
        groups = pivot_results.withColumn("group", F.col("neighbourhood"))
        if metrics["unsettled"] > MAX_UNSPLIT_DOCS:
            groups = _split_large_neighbourhoods(groups, pivots, threshold)
        tiles = tiles.union(_build_pending_tiles(groups))
    return _compare(tiles, threshold).union(pivot_edges)


def _choose_block_count(num_docs: Column, shingles: Column) -> Column:
    """Choose a block count that balances parallelism against replication and caps block size."""
    preferred = F.least(num_docs / MIN_BLOCK_DOCS, F.lit(_PREFERRED_BLOCKS))
    required = F.greatest(
        preferred, num_docs / MAX_BLOCK_DOCS, shingles / MAX_BLOCK_SHINGLES
    )
    return F.least(F.ceil(required), num_docs)


def _find_large_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    """Return multi-block neighbourhoods, each with a pivot that has its most frequent sketch."""
    sketch_stats = shingle_sets.groupBy("neighbourhood", "token_bits").agg(
        F.count("*").alias("docs"),
        F.sum("n_shingles").alias("total"),
        F.min("doc").alias("doc"),
    )
    return (
        sketch_stats.groupBy("neighbourhood")
        .agg(
            F.min_by("doc", F.struct(-F.col("docs"), "doc")).alias("pivot"),
            _choose_block_count(F.sum("docs"), F.sum("total")).alias("blocks"),
        )
        .filter("blocks > 1")
    )


def _plan_blocks(groups: DataFrame) -> DataFrame:
    """Compute each group's block counts and ``load``, the estimated shingle count of its tiles."""
    matches_pivot = F.col("settled")

    def count_shingles(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_shingles")).otherwise(0)).cast("double")

    def count_blocks(condition: Column) -> Column:
        return _choose_block_count(F.count_if(condition), count_shingles(condition))

    load = count_shingles(F.lit(True)) * count_blocks(~matches_pivot) + count_shingles(
        ~matches_pivot
    ) * count_blocks(matches_pivot)
    return groups.groupBy("neighbourhood", "group").agg(
        count_blocks(~matches_pivot).alias("open_blocks"),
        count_blocks(matches_pivot).alias("settled_blocks"),
        load.alias("load"),
    )


def _split_large_neighbourhoods(
    groups: DataFrame, pivots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split each neighbourhood with multiple unmatched blocks, if doing so reduces its load."""
    split_candidates, metrics = materialize_with_metrics(
        _plan_blocks(groups).filter("open_blocks > 1"), n="count(*)"
    )
    if not metrics["n"]:
        return groups
    members = materialize(
        groups.join(split_candidates, "neighbourhood", "semi")
        .distinct()
        .withColumn("member", F.xxhash64("doc", "shingles"))
    )
    prefix_groups = group_by_prefix(
        members.join(pivots.drop("other"), "neighbourhood"), threshold
    )
    split_loads = (
        _plan_blocks(prefix_groups)
        .groupBy("neighbourhood")
        .agg(F.sum("load").alias("split_load"))
    )
    to_split = materialize(
        split_candidates.join(split_loads, "neighbourhood", "left").filter(
            "coalesce(split_load, 0) < load"
        )
    )
    split_groups = prefix_groups.join(to_split, "neighbourhood", "semi").join(
        members.select("member", "doc", "shingles"), "member"
    )
    columns = "neighbourhood", "group", "doc", "n_shingles", "shingles", "settled"
    unsplit_groups = groups.join(to_split, "neighbourhood", "anti")
    return materialize(split_groups.select(*columns)).union(
        unsplit_groups.select(*columns)
    )


def _build_pending_tiles(groups: DataFrame) -> DataFrame:
    """Pair each unmatched block with every other block. Pivot-matched blocks are numbered last.

    A tile also compares members within each block, so only a group's sole block is self-paired.
    """
    block_expr = """if(settled, open_blocks + pmod(xxhash64(doc), settled_blocks),
                           pmod(xxhash64(doc), open_blocks))"""
    partner_expr = (
        "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1))"
    )
    tile_expr = (
        "xxhash64(group, least(block, partner), greatest(block, partner)) as tile"
    )
    block_plan = _plan_blocks(groups).filter("open_blocks > 0")
    return (
        lookup_join(groups.distinct(), block_plan, ["neighbourhood", "group"])
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.expr(partner_expr))
        .filter("block != partner or open_blocks + settled_blocks = 1")
        .selectExpr(tile_expr, "doc", "shingles")
    )


def _meets_jaccard_threshold(threshold: Fraction, overlap, size_sum):
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _make_similarity_udf(threshold: Fraction):
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        left_sets = Ragged.from_binary(left, np.uint64)
        right_sets = Ragged.from_binary(right, np.uint64)
        overlaps = [
            len(np.intersect1d(left_sets[row], right_sets[row], True))
            for row in range(len(left_sets))
        ]
        return pa.array(
            _meets_jaccard_threshold(
                threshold, np.array(overlaps), left_sets.counts + right_sets.counts
            )
        )

    return F.arrow_udf(is_similar, "boolean")


def _compare(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(partial(_compare_tiles, threshold), EDGE_SCHEMA)


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        docs = batch["doc"].to_numpy()
        sets = Ragged.from_binary(batch["shingles"], np.uint64)
        edges = []
        for start, stop in iter_key_runs(batch["tile"].to_numpy()):
            offsets = sets.offsets[start : stop + 1]
            tile = Ragged(sets.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            sizes = tile.counts
            is_similar = _meets_jaccard_threshold(
                threshold, intersection_sizes(tile), sizes[:, None] + sizes
            )
            edges.append(
                build_spanning_edges(docs[start:stop], *np.nonzero(is_similar))
            )
        if edges:
            yield pa.concat_batches(edges)


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i < j`` at ``[i, j]``, zero elsewhere.

    Low-frequency values are counted pair by pair, and frequent values by a matrix product.
    """
    num_sets = len(sets)
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    set_idx = sets.rows[order]
    value_ids = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    is_frequent = np.bincount(value_ids)[value_ids] > _MAX_SPARSE_FREQUENCY

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    positions = np.flatnonzero(~is_frequent)
    offset = 0
    padded_ids = np.append(value_ids, -1)
    while len(positions):
        offset += 1
        positions = positions[padded_ids[positions + offset] == padded_ids[positions]]
        np.add.at(
            overlaps.ravel(),
            set_idx[positions] * num_sets + set_idx[positions + offset],
            1,
        )

    if is_frequent.any():
        set_idx = set_idx[is_frequent]
        col_idx = np.unique(value_ids[is_frequent], return_inverse=True)[1]
        chunk_width = min(col_idx[-1] + 1, max(1, _MAX_MATRIX_CELLS // num_sets))
        for start, stop in iter_key_runs(col_idx // chunk_width):
            incidence = np.zeros((num_sets, chunk_width), np.float32)
            incidence[set_idx[start:stop], col_idx[start:stop] % chunk_width] = 1
            overlaps += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return overlaps
