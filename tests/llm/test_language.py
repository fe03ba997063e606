"""Test language classifier training and prediction over full documents."""

from zlib import crc32

import numpy as np
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.byte_network import ByteNetwork, NetworkConfig
from shelfwatch.llm.language import identify_language, train_language_model
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)

FAST_TRAINING_SHAPE = NetworkConfig(steps=120)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = list(SYLLABLES) * 30
    texts = [generate_text(n, 60, language) for n, language in enumerate(languages)]
    return create_documents_df(
        spark, [*texts, None, "123", "unlabelled"], [*languages, "none", "digits", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, shape=FAST_TRAINING_SHAPE)


def test_predicts_language_of_held_out_documents(spark, corpus):
    true_labels = {row["doc_id"]: row["lang"] for row in corpus.rows("documents")}
    rows = collect_by_doc_id(queries.language_predictions(spark, corpus.path))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) and np.mean(is_correct) >= 0.98


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = (
        f"{generate_text(1, 5_000, 'north')} {generate_text(1, 15_000, 'south')}"
    )
    rows = collect_by_doc_id(
        identify_language(
            create_documents_df(spark, [mixed_text, "ко", None, "", "1 + 2 €"]), model
        )
    )
    assert model.languages == ("east", "north", "south")
    assert [row["lang_pred"] for row in rows] == ["south", "east", "und", "und", "und"]
    assert 0.7 < rows[0]["score"] < 0.8 and rows[-1]["score"] == 0


def test_training_is_invariant_to_order_partitioning_and_duplicates(labelled, model):
    retrained = train_language_model(
        labelled.union(labelled.limit(9)).repartition(5), shape=FAST_TRAINING_SHAPE
    )
    assert np.array_equal(
        retrained.network.weights["output"], model.network.weights["output"]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, ["some words"])
    assert collect_by_doc_id(
        identify_language(docs_df, train_language_model(docs_df)), "lang_pred"
    ) == ["und"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, NetworkConfig(window=12, embedding=3, filters_per_width=2))
    windows = rng.permutation(256)[:60].reshape(5, 12)
    classes = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[range(5), classes].astype(float)
        ).mean()

    for name, gradient in network.gradients(windows, classes).items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        network.weights[name] += step
        loss_plus = compute_loss()
        network.weights[name] -= 2 * step
        assert (loss_plus - compute_loss()) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )
        network.weights[name] += step
