"""Injected toxic passages are detected at the correct offsets. The insults are invented words."""

import random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import queries
from shelfwatch.llm.maximal_segments import maximal_segments
from shelfwatch.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support.frames import create_df

INSULTS = ["grubwit", "snarg", "blöth", "muckle"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_max_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the segment with the highest positive sum (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, best_start, best_end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_max_segments(scores, start, best_start),
        (best_start, best_end, score),
        *reference_max_segments(scores, best_end, end),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores)) == reference_max_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    toxic_texts = [
        f"{generate_text(n, 60)} {' '.join(rng.sample(INSULTS, 2))}" for n in range(40)
    ]
    toxic_texts += [
        f"{generate_text('copied', 150)} bystander snarg {n}" for n in range(100)
    ]
    texts = (
        toxic_texts + [generate_text(n, 100) for n in range(100, 400)] + EDGE_CASE_TEXTS
    )
    labels = [
        {"doc_id": n, "toxic": int(n < len(toxic_texts))} for n in range(len(texts))
    ]
    labels += [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 200},
        {"toxic": 1},
        {"doc_id": 9_999, "toxic": 1},
    ]
    return train_toxicity_model(
        create_documents_df(spark, texts), create_df(spark, labels, LABEL_SCHEMA)
    )


def test_model_learns_insults_but_not_neutral_words_from_near_duplicates(model):
    log_odds = model.lexicon.log_odds
    assert {word for word, odds in log_odds.items() if odds > 5} == set(INSULTS)
    neutral_words = [
        "bystander",
        *generate_text("copied", 150).lower().replace(".", "").split(),
    ]
    assert all(log_odds.get(word, 0) < 2 for word in neutral_words)


def test_locates_each_toxic_passage_in_long_text(spark, model):
    passages = ["Grubwit, you “BLÖTH” snarg muckle", "muckle and snarg grubwit snarg"]
    text = f"\U0001f600 {generate_text(1, 60_000)} {passages[0]} {generate_text(2, 60_000)} {passages[1]}!"
    toxic_row, *clean_rows = collect_by_doc_id(
        score_toxicity(
            create_documents_df(spark, [text, generate_text(3, 900), *EDGE_CASE_TEXTS]),
            model,
        )
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in toxic_row["passages"]
    ] == passages
    assert toxic_row["score"] > 0.9
    assert all(0 <= row["score"] < 0.05 and not row["passages"] for row in clean_rows)


@pytest.mark.parametrize("labels", [[], [{"doc_id": 0, "toxic": 0}]])
def test_model_trained_without_both_classes_predicts_non_toxic(spark, labels):
    docs = create_documents_df(spark, ["some words"])
    degenerate_model = train_toxicity_model(
        docs, create_df(spark, labels, LABEL_SCHEMA)
    )
    assert (
        0 < collect_by_doc_id(score_toxicity(docs, degenerate_model), "score")[0] < 0.5
    )


def test_held_out_predictions_meet_false_positive_and_recall_targets(spark, corpus):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_by_doc_id(queries.toxicity_scores(spark, corpus.path))
    }
    assert all(
        row["held_out"] == (crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row for row in corpus.rows("labels") if rows_by_id[row["doc_id"]]["held_out"]
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                rows_by_id[row["doc_id"]]["predicted"]
                for row in held_out
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.02 and recall >= 0.5
