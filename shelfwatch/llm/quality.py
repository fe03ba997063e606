"""Text quality filters based on repetition counts and divergence from natural prose.

Natural prose in a given language has stable distributions of character classes and common words.
Keyword lists, all-caps text, symbol noise and repetition all shift those distributions, so a single
metric, the Jensen-Shannon distance to a language profile, replaces a separate rule for each.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import with_batch_columns, collect_at_most, text_or_empty
from shelfwatch.llm.words import (
    CHARACTER_START,
    NOT_SPACE,
    HashIndex,
    Ragged,
    Spans,
    TextBatch,
    make_byte_mask,
    mix64,
    tokenize_words,
    ranges,
    shingles,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "pause",
    "punctuation",
    "symbol",
)
MAX_LANGUAGES = 1_000

_NOISE_SYMBOLS = "#*$%&|<>"
_PAUSE_PUNCTUATION = ".,;:、。，；：،।"
_NOISE_BYTES = make_byte_mask(lambda byte: byte in _NOISE_SYMBOLS.encode())
_NOT_NEWLINE = make_byte_mask(lambda byte: byte != b"\n")
_REPEAT_WINDOW = 3
_WORDS_PER_SYMBOL = 10

_COUNTS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, repetition and distance to a language profile."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over ``CHARACTER_CLASSES`` and common words plus an "other" bin."""

    language: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: int = 30,
    rules: QualityRules = QualityRules(),
) -> list[LanguageProfile]:
    """Fit a profile for each language from all its texts that pass the count-based rules.

    Rows with a null language and texts with more than one symbol per ten words are excluded. Only
    the aggregated histograms are collected to the driver.
    """
    texts_df = docs.select(F.col(lang_col).cast("string"), F.col(text_col)).toDF(
        "lang", "text"
    )
    schema = "counted array<struct<is_word: boolean, name: string, times: bigint>>"
    counts_df = with_batch_columns(
        texts_df.filter("lang is not null"),
        text_or_empty("text"),
        schema,
        partial(_compute_profile_counts, rules),
    )
    frequency_window = Window.partitionBy("lang", "is_word").orderBy(
        F.desc("times"), "name"
    )
    max_bins = max(common_words + 1, len(CHARACTER_CLASSES))
    top_counts_df = (
        counts_df.select("lang", F.inline("counted"))
        .groupBy("lang", "is_word", "name")
        .agg(F.sum("times").alias("times"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= max_bins)
    )
    histograms = defaultdict(lambda: ({}, {}))
    rows = collect_at_most(
        top_counts_df, 2 * max_bins * MAX_LANGUAGES, "entries of all references"
    )
    for row in sorted(rows, key=lambda row: (row.lang, row.place)):
        histograms[row.lang][row.is_word][row.name] = row.times
    return [
        _build_profile(lang, *counts, common_words)
        for lang, counts in histograms.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageProfile],
    *,
    text_col: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add full-text statistics, distances to the nearest language profile, and a ``kept`` flag.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of an earlier line)
    and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts that are too
    short or too repetitive. Other texts are kept if ``char_distance`` and ``word_distance`` to
    ``nearest_lang`` are within the thresholds, which are relaxed for sampling noise in short texts.

    Null text is treated as empty and fails. If ``references`` is empty, the distances are null and
    only the count-based rules apply. Ties go to the earlier profile. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten. No shuffle occurs.
    """
    verdict_schema = (
        "nearest_lang string, char_distance double, word_distance double, kept boolean"
    )
    indexes = [HashIndex.of_words(profile.common_words) for profile in references]
    evaluate_batch = partial(_judge, references, indexes, rules)
    return with_batch_columns(
        docs,
        text_or_empty(text_col),
        f"{_COUNTS_SCHEMA}, {verdict_schema}",
        evaluate_batch,
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return each row's distance to ``reference_probs``: 0 if equal, 1 if disjoint or all zero."""
    totals = counts.sum(axis=1, keepdims=True)
    observed_probs = counts / np.maximum(totals, 1)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((observed_probs + reference_probs) / 2)
        - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )
    return np.sqrt(np.where(totals[:, 0] > 0, divergence.clip(0, 1), 1))


def _judge(
    references: list[LanguageProfile],
    indexes: list[HashIndex],
    rules: QualityRules,
    texts: pa.Array,
) -> dict:
    stats = _compute_text_stats(rules, texts)
    if not references:
        nulls = pa.nulls(len(texts))
        null_columns = {
            "nearest_lang": nulls,
            "char_distance": nulls,
            "word_distance": nulls,
        }
        return {**stats, **null_columns, "kept": ~stats["base_failed"]}

    class_counts = _count_character_classes(texts)
    word_hashes = tokenize_words(texts).hashes()
    distances, threshold_ratios = [], []
    for profile, index in zip(references, indexes):
        char_result = _compare_to_profile(
            class_counts, profile.class_shares, rules.max_char_distance
        )
        word_counts = _count_common_words(word_hashes, index, len(profile.common_words))
        word_result = _compare_to_profile(
            word_counts, profile.word_shares, rules.max_word_distance
        )
        distances.append((char_result[0], word_result[0]))
        threshold_ratios.append(np.maximum(char_result[1], word_result[1]))
    distances = np.array(distances)
    passes = np.array(threshold_ratios) <= 1
    nearest = np.lexsort((distances.sum(axis=1), ~passes), axis=0)[0]
    char_distance, word_distance = (
        distances[nearest, :, np.arange(len(texts))].round(6).T
    )
    return {
        **stats,
        "nearest_lang": pa.array([profile.language for profile in references]).take(
            nearest
        ),
        "char_distance": char_distance,
        "word_distance": word_distance,
        "kept": passes.any(axis=0) & ~stats["base_failed"],
    }


def _compare_to_profile(
    counts: np.ndarray, reference_probs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distance and its ratio to the noise-adjusted threshold.

    A sample of size ``n`` from the profile itself diverges by about ``(bins - 1) / (8 n ln 2)``.
    """
    distance = jensen_shannon_distance(counts, reference_probs)
    sampling_noise = (len(reference_probs) - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), len(reference_probs))
    )
    return distance, distance / np.sqrt(threshold**2 + sampling_noise)


def _compute_text_stats(rules: QualityRules, texts: pa.Array) -> dict:
    batch = TextBatch(texts)
    words = batch.split(NOT_SPACE)
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words.hashes())
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    return {
        "n_words": n_words,
        "word_chars": batch.count(
            batch.marks(NOT_SPACE) & batch.marks(CHARACTER_START)
        ),
        "n_symbols": batch.count(batch.marks(_NOISE_BYTES)),
        "n_dup_lines": _count_duplicate_lines(batch.split(_NOT_NEWLINE), words),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < rules.min_words) | is_repetitive,
    }


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    word_start_idx, word_end_idx = np.searchsorted(
        words.starts, (lines.starts, lines.ends)
    )
    non_blank_idx = np.flatnonzero(word_end_idx > word_start_idx)
    hashes = Ragged(
        lines.hashes().values[non_blank_idx],
        np.searchsorted(non_blank_idx, lines.offsets),
    )
    return hashes.counts - hashes.as_sets().counts


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = shingles(words, _REPEAT_WINDOW)
    keys = ngrams.values + mix64(ngrams.rows.view(np.uint64))
    sorted_keys = np.sort(keys)
    repeated_idx, _ = HashIndex(
        np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).matches(keys)
    repeat_starts = ranges(words.offsets[:-1], ngrams.counts)[repeated_idx]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return Ragged(is_repeated, words.offsets).sums()


def classify_character(character: str) -> str:
    """Return the ``CHARACTER_CLASSES`` entry for a character in any script."""
    unicode_category = category(character)
    if character.isspace():
        return "space"
    if character in _PAUSE_PUNCTUATION:
        return "pause"
    if character in _NOISE_SYMBOLS:
        return "symbol"
    if unicode_category in ("Lu", "Lt"):
        return "capital"
    return {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}.get(
        unicode_category[0], "symbol"
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    class_lookup = np.bincount(code_points, minlength=1)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            classify_character(chr(code_point))
        )
    n_classes = len(CHARACTER_CLASSES)
    flat_idx = (
        np.repeat(n_classes * np.arange(len(strings)), list(map(len, strings)))
        + class_lookup[code_points]
    )
    return np.bincount(flat_idx, minlength=n_classes * len(strings)).reshape(
        -1, n_classes
    )


def _count_common_words(
    words: Ragged, vocab_index: HashIndex, vocab_size: int
) -> np.ndarray:
    positions, word_ids = vocab_index.matches(words.values)
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    counts = np.bincount(
        rows * vocab_size + word_ids, minlength=vocab_size * len(words)
    ).reshape(len(words), vocab_size)
    return np.column_stack([counts, words.counts - counts.sum(axis=1)])


def _compute_profile_counts(rules: QualityRules, texts: pa.Array) -> dict:
    """Count each character class and word per valid text. The empty name holds the word total."""
    words = tokenize_words(texts)
    distinct_idx, word_counts = words.tally()
    totals = np.column_stack([_count_character_classes(texts), np.diff(words.offsets)])
    text_idx, column_idx = np.divmod(np.arange(totals.size), totals.shape[1])
    names = pa.array([*CHARACTER_CLASSES, ""]).take(column_idx)
    entries = pa.record_batch(
        {
            "is_word": np.append(
                column_idx == len(CHARACTER_CLASSES), np.ones(len(word_counts), bool)
            ),
            "name": pa.concat_arrays([names, words.strings(distinct_idx)]),
            "times": np.append(totals, word_counts),
        }
    )
    text_idx = np.append(
        text_idx, np.searchsorted(words.offsets, distinct_idx, "right") - 1
    )
    stats = _compute_text_stats(rules, texts)
    is_noisy = stats["n_symbols"] * _WORDS_PER_SYMBOL > stats["n_words"]
    valid_idx = np.flatnonzero(~(stats["base_failed"] | is_noisy)[text_idx])
    sorted_idx = valid_idx[np.argsort(text_idx[valid_idx], kind="stable")]
    offsets = np.searchsorted(text_idx[sorted_idx], np.arange(len(texts) + 1))
    return {
        "counted": pa.ListArray.from_arrays(
            offsets, entries.take(sorted_idx).to_struct_array()
        )
    }


def _build_profile(
    language: str, class_counts: dict, word_counts: dict, vocab_size: int
) -> LanguageProfile:
    total_words = word_counts.pop("")
    vocab = list(word_counts)[:vocab_size]
    word_hist = np.array([*(word_counts[word] for word in vocab), total_words], float)
    word_hist[-1] -= word_hist[:-1].sum()
    class_hist = np.array([class_counts[name] for name in CHARACTER_CLASSES])
    return LanguageProfile(
        language,
        class_hist / max(1, class_hist.sum()),
        vocab,
        word_hist / max(1, total_words),
    )
