"""Quality counts match a pure-Python reference, and profile distances separate junk from prose."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)


def expected_quality_counts(text: str | None) -> dict:
    words = split_on_whitespace(text)
    trigram_counts = Counter(trigrams := word_ngrams(words, 3))
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_corpus_counts_match_reference_and_verdicts_match_labels(spark, corpus):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_by_doc_id(queries.quality_verdicts(spark, corpus.path))
    }
    for doc in corpus.rows("documents"):
        assert (
            expected_quality_counts(doc["text"]).items()
            <= rows_by_id[doc["doc_id"]].items()
        )
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"]) for row in corpus.rows("labels")
    ]
    assert not any(row["kept"] and row["base_failed"] for row, _ in labelled_rows)
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labelled_rows
                if not row["base_failed"]
            ]
        )
        > 0.98
    )


def test_uses_only_count_rules_without_language_profiles(spark):
    rng = random.Random(7)
    fragments = ["a", "b", "A", "é", "#", " ", " ", "\n", "\r\n", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 130_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    docs = create_documents_df(spark, texts)
    for text, row in zip(
        texts,
        collect_by_doc_id(evaluate_quality(docs, fit_language_profiles(docs))),
        strict=True,
    ):
        assert expected_quality_counts(text).items() <= row.items()
        assert row["kept"] != row["base_failed"] and row["char_distance"] is None


def test_profile_distance_rejects_junk_and_keeps_short_prose(spark):
    languages = ["north", "east"] * 20
    train_df = create_documents_df(
        spark,
        [generate_text(n, 300, language) for n, language in enumerate(languages)],
        languages,
    )
    profiles = fit_language_profiles(train_df)
    assert all(profile.word_shares.sum() == pytest.approx(1) for profile in profiles)
    words = generate_text("new", 600).split()
    junk_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(w for w in words if len(w) > 5),
    ]
    prose_texts = [
        generate_text("new", 600),
        generate_text("new", 55),
        generate_text("new", 200, "east"),
    ]
    rows = collect_by_doc_id(
        evaluate_quality(create_documents_df(spark, junk_texts + prose_texts), profiles)
    )
    assert [row["kept"] for row in rows] == [False] * 3 + [True] * 3
    assert [row["nearest_lang"] for row in rows[3:]] == ["north", "north", "east"]


def test_jensen_shannon_distance_is_zero_when_equal_and_one_when_disjoint():
    counts = np.array([[3, 3, 0], [0, 0, 5], [0, 0, 0], [1, 0, 0]])
    distances = jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, 1, 0.5579], abs=1e-4)
