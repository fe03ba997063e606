"""Reduce the edges found by a task to a spanning forest with at most one row per document."""

import numpy as np
import pyarrow as pa

EDGE_SCHEMA = "doc bigint, other bigint"


def build_spanning_edges(
    doc_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return an edge from each non-root document to the lowest id in its connected component.

    Input edge ``i`` connects ``doc_ids[left[i]]`` and ``doc_ids[right[i]]``.
    """
    unique_ids, node_indices = np.unique(doc_ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    non_root = parent != np.arange(len(unique_ids))
    return pa.record_batch(
        {"doc": unique_ids[non_root], "other": unique_ids[parent[non_root]]}
    )
