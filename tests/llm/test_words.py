"""Batched tokenization and shingling match a per-text reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.frames import rebatch_by_key
from shelfwatch.llm.links import build_spanning_edges
from shelfwatch.llm.words import (
    NOT_SPACE,
    Ragged,
    TextBatch,
    minhashes,
    mix64,
    shingles,
)
from tests.llm.support import split_on_whitespace, word_ngrams


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aab \n\x00é", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    sliced = pa.array(["skipped", *texts])[1:]
    shingle_hashes = shingles(TextBatch(sliced).split(NOT_SPACE).hashes(), width)
    expected = [word_ngrams(split_on_whitespace(text), width) for text in texts]
    assert shingle_hashes.counts.tolist() == list(map(len, expected))
    assert shingle_hashes.as_sets().counts.tolist() == [
        len(set(ngrams)) for ngrams in expected
    ]
    pairs = set(zip(sum(expected, []), shingle_hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(shingle_hashes.values))


def test_minhash_agreement_has_binomial_mean_and_std():
    num_pairs, num_hashes = 400, 128
    values = mix64(np.arange(num_pairs * 80, dtype=np.uint64)).reshape(num_pairs, 80)
    left, right = (
        Ragged.from_matrix(part) for part in (values[:, :70], values[:, 10:])
    )
    agreement = (minhashes(left, num_hashes) == minhashes(right, num_hashes)).mean(
        axis=1
    )
    assert abs(agreement.mean() - 0.75) < 0.01
    assert abs(agreement.std() - (0.75 * 0.25 / num_hashes) ** 0.5) < 0.005


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    keys = [[1, 1], [1, 2, 3], [3], [], [3, 3], [4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1, 2], [3, 3, 3, 3], [4]]


def test_spanning_edges_link_each_document_to_its_component_root():
    doc_ids = np.array([50, 40, 30, 20, 10, 7, 8, 40])
    edges = build_spanning_edges(
        doc_ids, np.array([0, 7, 2, 0, 5]), np.array([1, 2, 3, 2, 5])
    )
    assert edges.to_pydict() == {"doc": [30, 40, 50], "other": [20, 20, 20]}
