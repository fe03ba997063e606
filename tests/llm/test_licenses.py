"""Test license detection, including suppression of matches nested inside another match."""

import re

import pyarrow as pa
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.license_signatures import (
    CLAUSE,
    MENTION,
    NAME,
    SIGNATURES,
    Signature,
)
from shelfwatch.llm.licenses import LicenseScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    collect_by_doc_id,
    word_ngrams,
)

BSD_NOTICE = "Redistribution and use in source and binary forms, with or without modification, is free."
NON_ENDORSEMENT_CLAUSE = "The name may not be used to endorse or promote products."

NOTICES = {
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3": "gpl-3",
    "GNU Lesser General Public License, version 2.1": "lgpl-2",
    "GNU Affero General Public License v3": "agpl-3",
    "see the GNU General Public License": "gpl",
    "CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "CC BY 4.0 or CC BY-NC": "cc-by,cc-by-nc",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "a Creative Commons Attribution-ShareAlike license": "cc-by-sa",
    "Attribution - Pas d’Utilisation Commerciale": "cc-by-nc",
    "Creative Commons CC0 1.0 Universal": "cc0",
    BSD_NOTICE: "bsd-2-clause",
    f"{BSD_NOTICE} {NON_ENDORSEMENT_CLAUSE}": "bsd-3-clause",
    f"{BSD_NOTICE} All advertising materials mentioning features must say so. {NON_ENDORSEMENT_CLAUSE}": "bsd-4-clause",
    "Alle Rechte vorbehalten. Tous droits réservés.": "all-rights-reserved",
    "Ein Fahrer mit Lizenz. Submit licenses to the Apache tribe.": "",
}


def scan(text: str, signatures=SIGNATURES) -> dict:
    return {
        name: values[0]
        for name, values in LicenseScanner(signatures).scan(pa.array([text])).items()
    }


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_detects_licenses_in_notice(notice, labels):
    assert ",".join(scan(notice)["licenses"]) == labels


def test_keyword_prefilter_has_no_false_negatives():
    """Every alternative in a pattern must contain its keyword, so it cannot match without it."""
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        pattern, keyword = signature.pattern, signature.keyword
        while group := re.search(r"\(\?([:!])([^()]*)\)(\?|\{0,\d+\}\??)?", pattern):
            requires_keyword = group[1] == ":" and not group[3]
            requires_keyword &= all(
                keyword in branch.split() for branch in group[2].split("|")
            )
            pattern = pattern.replace(group[0], f" {keyword * requires_keyword} ", 1)
        assert all(
            keyword in branch.split() for branch in pattern.split("|")
        ), signature


def test_suppresses_nested_matches_by_priority_then_length_then_order():
    signatures = [
        Signature("long", NAME, "b", "a b c"),
        Signature("its twin", NAME, "b", "a b c"),
        Signature("inside", NAME, "b", "b c"),
        Signature("inside but surer", CLAUSE, "b", "b"),
        Signature("overlapping", MENTION, "d", "c d"),
    ]
    assert scan("A-b, c d", signatures)["licenses"] == [
        "inside but surer",
        "long",
        "overlapping",
    ]
    assert scan("a b c", [])["licenses"] == []


def test_counts_every_occurrence_of_watched_phrases(spark, corpus, tmp_path):
    texts = (
        [row["text"] for row in corpus.rows("documents")]
        + EDGE_CASE_TEXTS
        + list(NOTICES)
    )
    texts += ["cc by nc " * 20_000, "é UNDER_the\nMIT license"]
    texts += ["cc by ncé", "apache license version 20"]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_doc_id(queries.license_findings(spark, str(tmp_path)))
    for text, row in zip(texts, actual, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        label_by_pos = {
            pos: phrase.label
            for phrase in queries.WATCHED_PHRASES
            for pos, ngram in enumerate(
                word_ngrams(words, phrase.pattern.count(" ") + 1)
            )
            if " ".join(ngram) == phrase.pattern
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(label_by_pos))
        assert row["first_word"] == min(label_by_pos, default=None)
        assert row["last_word"] == max(label_by_pos, default=None)
        assert row["base_labels"] == ",".join(sorted(set(label_by_pos.values())))
        assert set(label_by_pos.values()) <= set(row["labels"].split(","))
        assert bool(row["labels"]) == (0 < row["score"] <= 1)
