"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfwatch.llm import confirmation, frames, queries
from shelfwatch.llm.chosen_path import Forest
from shelfwatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from shelfwatch.llm.prefix_filter import group_by_prefix
from shelfwatch.llm.words import Ragged, counts_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)
from tests.support.frames import assert_rows_equal, create_df, settings


def brute_force_components(texts: dict) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(ascii_lower(text))
        shingles[doc_id] = (
            set(map(hash, word_ngrams(words, min(5, len(words))))) if words else set()
        )
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left, left_set), (right, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 75 * (len(left_set) + len(right_set) - overlap):
            if components[left] is not components[right]:
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(component),
            "kept": doc_id == min(component),
        }
        for doc_id, component in components.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, corpus):
    expected = brute_force_components(
        {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, corpus.path), expected)


@pytest.mark.parametrize("unsplit", [confirmation.MAX_UNSPLIT_DOCS, 10])
def test_handles_dense_clusters_chains_boilerplate_and_threshold_pairs(
    spark, monkeypatch, unsplit
):
    monkeypatch.setattr(confirmation, "MAX_UNSPLIT_DOCS", unsplit)
    rng = random.Random(1)
    chain_words = [f"w{n}" for n in range(400)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b", "A\tB", "b a", "É x", "é x"]
    texts += [
        apply_random_edits(generate_text("crowd", 100), rng.randrange(6), rng)
        for _ in range(400)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('footer', 30)} {generate_text(n, 50)}" for n in range(200)
    ]
    texts += [generate_text("long", 120_000), generate_text("long", 100_000)]
    for pair_id in range(150):
        words = generate_text("footer", 30).split() + [
            f"p{pair_id}w{n}" for n in range(54)
        ]
        texts += [" ".join(words), " ".join(words[: 64 - pair_id % 2])]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts).repartition(3), leaf_size=40
    )
    assert_rows_equal(groups_df, brute_force_components(dict(enumerate(texts))))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of shingle sets passed to each tiled comparison."""
    counts = []
    original_compare = confirmation._compare

    def count_and_compare(tiles_df, threshold):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, threshold)

    monkeypatch.setattr(confirmation, "_compare", count_and_compare)
    return counts


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, compared):
    docs_df = spark.range(6_000).selectExpr(
        "id as doc_id", f"concat('{generate_text(0, 80)} ', id) as text"
    )
    assert group_near_duplicates(docs_df).filter("kept").count() == 1
    assert compared == [0]


def test_templated_pages_are_compared_only_with_their_near_duplicates(spark, compared):
    n_pages, n_blocks = 22_000, 22
    body_expr = "transform(sequence(1, 20), n -> concat('b', id div 2, 'w', n))"
    text_expr = f"concat_ws(' ', '{generate_text('template', 100)}', {body_expr}, string(id)) as text"
    groups_df = group_near_duplicates(
        spark.range(n_pages).selectExpr("id as doc_id", text_expr)
    )
    assert groups_df.filter("component_id = doc_id - doc_id % 2").count() == n_pages
    # Each page is compared with its near-duplicate and the pivot pair, replicated to every block.
    assert compared[0] <= 2 * n_pages + 2 * n_blocks


def test_similar_sets_of_varying_size_share_a_prefix_group(spark):
    rng, pivot = random.Random(4), set(range(28))
    sets = [
        {
            *rng.sample(range(28), rng.randint(18, 28)),
            *rng.sample(range(28, 44), n % 12),
        }
        for n in range(300)
    ]

    def is_similar(left_set: set, right_set: set) -> bool:
        return 4 * len(left_set & right_set) >= 3 * len(left_set | right_set)

    def to_bytes(values: set) -> bytes:
        return np.array(sorted(values), np.uint64).tobytes()

    members_df = spark.createDataFrame(
        [
            (0, n, len(s), is_similar(s, pivot), to_bytes(s), to_bytes(pivot))
            for n, s in enumerate(sets)
        ],
        [
            "neighbourhood",
            "member",
            "n_shingles",
            "settled",
            "shingles",
            "pivot_shingles",
        ],
    )
    groups = defaultdict(list)
    for row in group_by_prefix(members_df, Fraction(3, 4)).orderBy("member").collect():
        groups[row.group].append(row)
    candidate_pairs = {
        (left.member, right.member)
        for group in groups.values()
        for left, right in combinations(group, 2)
        if not (left.settled and right.settled)
    }
    required_pairs = {
        (left, right)
        for (left, left_set), (right, right_set) in combinations(enumerate(sets), 2)
        if is_similar(left_set, right_set)
        and not (is_similar(left_set, pivot) and is_similar(right_set, pivot))
    }
    assert len(required_pairs) > 500 and required_pairs <= candidate_pairs


@pytest.mark.parametrize("broadcast_ids", [frames.MAX_BROADCAST_IDS, 0])
def test_handles_duplicate_ids_null_ids_and_column_name_collisions(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", broadcast_ids)
    rows = [
        (1, "b"),
        (1, "b"),
        (2, "B"),
        (3, "z"),
        (3, "c"),
        (4, "z"),
        (None, "b"),
        (None, "b"),
    ]
    rows += [(5, None), (5, None), (6, "")]
    records = [
        {"doc_id": doc_id, "text": text, "doc": 0, "kept": "own"}
        for doc_id, text in rows
    ]
    docs_df = create_df(
        spark, records, "kept string, doc_id bigint, doc int, text string"
    )
    with settings(
        spark, {} if broadcast_ids else {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows_equal(
            drop_near_duplicates(docs_df), [records[i] for i in (0, 4, 6, 7, 8, 10)]
        )


def test_intersections_are_exact_for_rare_and_common_values():
    rng = random.Random(2)
    sets = [
        {int(rng.paretovariate(0.3)) % 9_999 for _ in range(rng.randrange(90))}
        for _ in range(60)
    ]
    values = np.array([value for value_set in sets for value in value_set], np.uint64)
    sizes = confirmation.intersection_sizes(
        Ragged(values, counts_to_offsets(list(map(len, sets))))
    )
    assert all(
        sizes[i, j] == len(sets[i] & sets[j]) for i, j in combinations(range(60), 2)
    )


def test_higher_recall_requires_more_trees():
    low_recall, high_recall = (
        Forest.for_recall(0.75, recall, 100) for recall in (0.9, 0.99999)
    )
    assert (
        low_recall.trees < high_recall.trees
        and low_recall.min_shared_tokens > high_recall.min_shared_tokens
    )
    with pytest.raises(ValueError, match="out of reach"):
        Forest.for_recall(0.3, 0.99, 100)
