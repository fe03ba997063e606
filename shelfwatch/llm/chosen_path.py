"""Candidate generation for a chosen-path similarity join, using only MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018).
Each tree node is a set of documents. It samples ``BRANCHING_FACTOR`` signature positions and has
one child per token found there, so two documents follow the same branch with probability equal to
their similarity. A node stops branching in two cases:

* It is small (a leaf). Its signatures are then compared pairwise.
* It is dense (flagged ``crowd``): its members are so similar that branching would replicate it
  faster than it splits. All its members are then mutual candidates, at one edge per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import rebatch_by_key
from shelfwatch.llm.links import EDGE_SCHEMA, build_spanning_edges
from shelfwatch.llm.words import Ragged, minhashes
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize, materialize_with_metrics

NUM_TOKENS = 128
BRANCHING_FACTOR = 2
SIGNATURE_SCHEMA = "tokens array<int>, token_bytes binary, token_bits bigint"

_SKETCH_BITS = 48
_MAX_TREES = 64


@dataclass(frozen=True)
class Forest:
    """Search parameters: tree count, maximum leaf size and minimum shared tokens per candidate."""

    trees: int
    leaf_size: int
    min_shared_tokens: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Size the forest to find a pair exactly at ``threshold`` with probability ``recall``.

        The false-negative budget is split evenly between pairs whose signatures share too few
        tokens by chance and pairs that every tree separates, regardless of tree depth.
        """
        miss_budget = (1 - recall) / 2
        shared = np.arange(NUM_TOKENS + 1)
        binom_coeffs = np.array([comb(NUM_TOKENS, count) for count in shared], float)
        pmf = (
            binom_coeffs * threshold**shared * (1 - threshold) ** (NUM_TOKENS - shared)
        )
        min_shared = int(np.searchsorted(np.cumsum(pmf), miss_budget, "right"))
        miss_prob = np.zeros(NUM_TOKENS + 1)
        for _ in range(NUM_TOKENS):
            miss_prob = (1 - shared / NUM_TOKENS * (1 - miss_prob)) ** BRANCHING_FACTOR
        for num_trees in range(1, _MAX_TREES + 1):
            if (pmf * miss_prob**num_trees)[min_shared:].sum() <= miss_budget:
                return cls(num_trees, leaf_size, min_shared)
        raise ValueError(
            f"a recall of {recall} is out of reach at a similarity of {threshold}"
        )


def compute_signatures(sets: Ragged) -> dict:
    """Compute MinHash tokens for branching, byte hashes for comparison and a density bit sketch."""
    tokens = minhashes(sets, NUM_TOKENS)
    flat = Ragged.from_matrix(tokens.view(np.int32))
    return {
        "tokens": pa.ListArray.from_arrays(flat.offsets, flat.values),
        "token_bytes": Ragged.from_matrix(_hash_to_byte(tokens)).to_binary(),
        "token_bits": _pack_bits(tokens[:, :_SKETCH_BITS]),
    }


def compute_token_bits(sets: Ragged) -> np.ndarray:
    """Compute only the ``token_bits`` sketch, which is often identical for near-duplicate sets."""
    return _pack_bits(minhashes(sets, _SKETCH_BITS))


def _hash_to_byte(tokens: np.ndarray) -> np.ndarray:
    return (tokens * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)


def _pack_bits(tokens: np.ndarray) -> np.ndarray:
    return (_hash_to_byte(tokens) & 1) @ (1 << np.arange(_SKETCH_BITS))


def find_candidate_edges(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return edges that connect every candidate pair, directly or transitively.

    ``signatures`` is a materialized table of ``doc`` and its signature. All trees are expanded
    together, level by level. Large nodes are only aggregated and joined, never held in one task.
    """
    roots = F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    members = _expand_child_nodes(signatures.withColumn("node", roots)).drop("tokens")
    level, max_node_size = _with_node_stats(members)
    is_leaf = F.col("size") <= forest.leaf_size
    node_aggs = F.min("doc").alias("other"), (
        _estimate_mean_similarity() * BRANCHING_FACTOR >= 1
    ).alias("crowd")
    leaves = [level.filter(is_leaf).select("node", "doc")]
    dense_edges = []
    if max_node_size > forest.leaf_size:
        # Most first-level nodes are singletons, so only run the density check on the large ones.
        large_nodes = level.filter(~is_leaf)
        large_nodes = lookup_join(
            large_nodes, large_nodes.groupBy("node").agg(*node_aggs), ["node"]
        )
        level = materialize(large_nodes.join(signatures.select("doc", "tokens"), "doc"))
    while max_node_size > forest.leaf_size:
        dense_edges.append(
            level.filter(~is_leaf & F.col("crowd")).select("doc", "other")
        )
        members = _expand_child_nodes(level.filter(~is_leaf & ~F.col("crowd")))
        level, max_node_size = _with_node_stats(members, *node_aggs)
        leaves.append(level.filter(is_leaf).select("node", "doc"))

    leaf_edges = (
        reduce(DataFrame.union, leaves)
        .join(signatures.select("doc", "token_bytes"), "doc")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(partial(_compare_leaves, forest.min_shared_tokens), EDGE_SCHEMA)
    )
    return reduce(DataFrame.union, dense_edges, leaf_edges)


def _with_node_stats(members: DataFrame, *extra_aggs: Column) -> tuple[DataFrame, int]:
    """Materialize non-singleton nodes' members with the node ``size``; also return the max size."""
    node_stats = (
        members.groupBy("node")
        .agg(F.count("*").alias("size"), *extra_aggs)
        .filter("size > 1")
    )
    level, metrics = materialize_with_metrics(
        lookup_join(members, node_stats, ["node"]), largest="max(size)"
    )
    return level, metrics["largest"] or 0


def _expand_child_nodes(members: DataFrame) -> DataFrame:
    def compute_child_id(branch: int) -> Column:
        seed = F.xxhash64("node", F.lit(branch))
        return F.xxhash64(
            seed, F.get("tokens", F.pmod(seed, F.lit(NUM_TOKENS)).cast("int"))
        )

    child_ids = F.explode(F.array(*map(compute_child_id, range(BRANCHING_FACTOR))))
    return members.select(child_ids.alias("node"), "doc", "token_bits", "tokens")


def _estimate_mean_similarity() -> Column:
    """Estimate a node's mean pairwise similarity: equal tokens share bits, others cancel out."""
    squared_biases = (
        f"pow(2 * sum(getbit(token_bits, {n})) / count(*) - 1, 2)"
        for n in range(_SKETCH_BITS)
    )
    return F.expr(" + ".join(squared_biases)) / _SKETCH_BITS


def _compare_leaves(
    min_shared: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        nodes = batch["node"].to_numpy()
        tokens = Ragged.from_binary(batch["token_bytes"]).values.reshape(-1, NUM_TOKENS)
        rows = np.arange(len(nodes))
        remaining_in_leaf = np.searchsorted(nodes, nodes, "right") - rows - 1
        left, right = [rows[:0]], [rows[:0]]
        for offset in range(1, remaining_in_leaf.max(initial=0) + 1):
            rows = rows[remaining_in_leaf[rows] >= offset]
            is_equal = tokens[rows] == tokens[rows + offset]
            matched_rows = rows[
                is_equal.view(np.uint8).sum(axis=1, dtype=np.uint8) >= min_shared
            ]
            left.append(matched_rows)
            right.append(matched_rows + offset)
        yield build_spanning_edges(
            batch["doc"].to_numpy(), np.concatenate(left), np.concatenate(right)
        )
