"""Detect license notices using prioritized signature rules.

Few texts mention a license, and those that do match few rules. A vectorized keyword lookup over
each batch therefore acts as a prefilter: a rule's regex runs only on texts containing its keyword.
Signatures overlap by design ("cc by" also matches "cc by nc sa 4 0"), so a detection is suppressed
if it is contained in a higher-ranked one.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwatch.llm.frames import with_batch_columns, iter_key_runs, text_or_empty
from shelfwatch.llm.license_signatures import CONFIDENCE, SIGNATURES, Signature
from shelfwatch.llm.words import ALPHANUMERIC, HashIndex, TextBatch, counts_to_offsets

_SCHEMA = """
    n_words bigint,
    detections array<struct<
        label: string, rule: int, first_word: bigint, end_word: bigint, suppressed: boolean>>,
    licenses array<string>,
    license_score double
"""


class Detection(NamedTuple):
    """A match of the signature at index ``rule`` on the words ``first_word <= i < end_word``."""

    label: str
    rule: int
    first_word: int
    end_word: int
    suppressed: bool = False


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, ``licenses`` and ``license_score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``licenses`` holds the sorted labels of the unsuppressed detections, and the score is their
    highest confidence. Ties between detections go to the earlier rule.

    Null or empty text has no detections and scores 0. All rows are preserved, including duplicates,
    and existing columns with these four names are overwritten. No shuffle is required.
    """
    return with_batch_columns(
        docs, text_or_empty(text_col), _SCHEMA, LicenseScanner(signatures).scan
    )


class LicenseScanner:
    """Scans text batches for licenses using compiled signatures and a keyword index."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = list(signatures)
        self._keywords = HashIndex.of_words(
            [signature.keyword for signature in signatures]
        )
        self._regexes = [
            re.compile(f" (?:{signature.pattern})(?= )") for signature in signatures
        ]

    def scan(self, texts: pa.Array) -> dict:
        words = TextBatch(pc.ascii_lower(texts)).split(ALPHANUMERIC)
        positions, rule_ids = self._keywords.matches(words.hashes().values)
        row_ids = np.searchsorted(words.offsets, positions, "right") - 1
        n_rules = max(1, len(self._signatures))
        row_ids, rule_ids = np.divmod(np.unique(row_ids * n_rules + rule_ids), n_rules)

        detections: list[list[Detection]] = [[] for _ in range(len(texts))]
        for start, stop in iter_key_runs(row_ids):
            row = row_ids[start]
            row_words = words.strings(np.arange(*words.offsets[row : row + 2]))
            detections[row] = self._resolve(
                self._detect(row_words, rule_ids[start:stop].tolist())
            )
        unsuppressed = [[d for d in row if not d.suppressed] for row in detections]
        return {
            "n_words": np.diff(words.offsets),
            "detections": detections,
            "licenses": [sorted({d.label for d in row}) for row in unsuppressed],
            "license_score": [
                max(map(self._confidence, row), default=0.0) for row in unsuppressed
            ],
        }

    def _confidence(self, detection: Detection) -> float:
        return CONFIDENCE[self._signatures[detection.rule].priority]

    def _detect(self, words: pa.Array, rule_ids: list[int]) -> list[Detection]:
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        space_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return [
            Detection(
                self._signatures[rule].label,
                rule,
                *space_offsets.searchsorted(match.span()),
            )
            for rule in rule_ids
            for match in self._regexes[rule].finditer(f" {text} ")
        ]

    def _resolve(self, detections: list[Detection]) -> list[Detection]:
        """Suppress detections contained in a higher-priority one or a longer one of equal priority.

        After sorting, each detection follows all those that could suppress it, so tracking the
        maximum end offset per priority is sufficient.
        """

        def get_priority(detection: Detection) -> int:
            return self._signatures[detection.rule].priority

        detections.sort(
            key=lambda d: (d.first_word, -d.end_word, -get_priority(d), d.rule)
        )
        max_ends: dict[int, int] = {}
        resolved = []
        for detection in detections:
            priority = get_priority(detection)
            covered = any(
                end >= detection.end_word
                for level, end in max_ends.items()
                if level >= priority
            )
            max_ends[priority] = max(max_ends.get(priority, 0), detection.end_word)
            resolved.append(detection._replace(suppressed=covered))
        return resolved
