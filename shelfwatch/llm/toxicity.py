"""Toxic passage detection using maximum-scoring segment search.

Each word is scored by its log-odds between toxic and clean texts, smoothed with Dirichlet priors.
Neutral words score slightly below zero, so a passage is a contiguous segment with a high total
score, and a short insult is not diluted by a long clean text around it.

In clean text of ``n`` words, the top segment score follows an extreme-value distribution: about
``K n exp(-S)`` segments reach a log-odds sum of ``S`` (Karlin and Altschul, PNAS 1990). A passage
is significant if this E-value is below one, and its evidence is the negative log E-value. A text's
evidence is the sum over its passages, calibrated to a probability by a Gumbel curve fitted to the
labels.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    with_batch_columns,
    collect_at_most,
    materialize_id_table,
    text_or_empty,
)
from shelfwatch.llm.maximal_segments import maximal_segments
from shelfwatch.llm.word_odds import WordPrior
from shelfwatch.llm.words import (
    CHARACTER_START,
    HashIndex,
    Ragged,
    Spans,
    minhashes,
    tokenize_words,
    shingles,
)
from shelfwatch.sources.scratch import materialize, scratch_scope

MAX_LEXICON_WORDS = 500_000

_PASSAGES_SCHEMA = (
    "passages array<struct<start: int, end: int, evidence: double>>, evidence double"
)
_NUM_DEDUP_KEYS = 4
_MIN_INFORMATIVE_LOG_ODDS = 0.5


class Lexicon:
    """Log-odds of informative words, a default for all others, and the toxic word rate ``K``."""

    def __init__(
        self, log_odds: dict[str, float], other_words: float, toxic_rate: float
    ):
        self.log_odds = log_odds
        self.other_words = other_words
        self.toxic_rate = toxic_rate
        self._index = HashIndex.of_words(list(log_odds))
        self._scores = np.array(list(log_odds.values()))

    def passages(self, texts: pa.Array) -> dict:
        """Return each text's significant passages, as code point offsets, and total evidence."""
        words = tokenize_words(texts)
        word_indices, lexicon_indices = self._index.matches(words.hashes().values)
        scores = Ragged(np.full(len(words.starts), self.other_words), words.offsets)
        scores.values[word_indices] = self._scores[lexicon_indices]
        passages_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(Ragged(scores.values > 0, scores.offsets).sums()):
            threshold = log(self.toxic_rate * len(scores[row]))
            starts, ends = _code_point_offsets(words, row)
            passages_by_row[row] = [
                (
                    starts[segment.start],
                    ends[segment.end - 1],
                    segment.score - threshold,
                )
                for segment in maximal_segments(scores[row])
                if segment.score > threshold
            ]
        evidence = [
            float(sum(passage[2] for passage in passages))
            for passages in passages_by_row
        ]
        return {"passages": passages_by_row, "evidence": evidence}


@dataclass(frozen=True)
class Calibration:
    """A Gumbel calibration curve. ``floor`` is the toxic fraction of texts with no evidence."""

    floor: float
    location: float
    scale: float

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        cdf = np.exp(-np.exp(((self.location - evidence) / self.scale).clip(-50, 50)))
        return self.floor + (1 - self.floor) * np.where(evidence > 0, cdf, 0)

    @classmethod
    def fit(
        cls, evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray
    ) -> "Calibration":
        """Fit the maximum a posteriori curve to the toxic and clean counts per evidence level.

        Assumes 1% label noise. With few labels, the prior keeps the curve near the standard Gumbel.
        """
        no_evidence = evidence <= 0
        floor = (toxic[no_evidence].sum() + 0.5) / (
            toxic[no_evidence].sum() + clean[no_evidence].sum() + 2
        )

        def log_posterior(curve: Calibration) -> float:
            probability = 0.01 + 0.98 * curve.chance(evidence)
            log_prior = -((curve.location / 5) ** 2 + log(curve.scale) ** 2) / 2
            return (
                toxic @ np.log(probability) + clean @ np.log1p(-probability) + log_prior
            )

        locations = np.geomspace(1, 101, 60) - 1
        scales = np.geomspace(0.5, 32, 13)
        return max(
            (cls(floor, loc, scale) for loc in locations for scale in scales),
            key=log_posterior,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon that scores words and a calibration that maps evidence to a probability."""

    lexicon: Lexicon
    calibration: Calibration


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Null labels are ignored, and an id with several labels is toxic if any of them is. Exact and
    near-duplicates count once; otherwise every word of a heavily duplicated toxic text would look
    toxic. If no word is informative, every text is scored with the fraction of toxic examples.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("doc"), F.col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("doc")
        .agg(F.bool_or("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc"), "doc")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_col), text_or_empty(text_col)).toDF("doc", "text")
    with scratch_scope():
        examples = _deduplicate_examples(
            texts.join(materialize_id_table(sampled_labels), "doc")
        )
        lexicon, toxic_holdout_lexicon, clean_holdout_lexicon = _fit_lexicons(examples)
        calibration = _fit_calibration(
            examples, toxic_holdout_lexicon, clean_holdout_lexicon
        )
    return ToxicityModel(lexicon, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the whole text is toxic), ``passages`` and ``evidence``.

    A passage is ``(start, end, evidence)`` in code points, with an exclusive end. Texts without
    passages, including null or empty ones, get the minimum score. All rows are preserved, including
    duplicates, and existing columns with these names are replaced. No shuffle is required.
    """
    schema = f"score double, {_PASSAGES_SCHEMA}"
    return with_batch_columns(
        docs, text_or_empty(text_col), schema, partial(_score_batch, model)
    )


def _score_batch(model: ToxicityModel, texts: pa.Array) -> dict:
    columns = model.lexicon.passages(texts)
    return {
        "score": model.calibration.chance(np.array(columns["evidence"])).round(6),
        **columns,
    }


def _code_point_offsets(words: Spans, row: int) -> tuple[list[int], list[int]]:
    """Return the start and end code point offsets of the words in one text."""
    begin, end = words.batch.offsets[row : row + 2]
    is_char_start = np.frombuffer(
        words.batch.data[begin:end].translate(CHARACTER_START), bool
    )
    char_index = np.cumsum(is_char_start) - 1
    row_slice = slice(*words.offsets[row : row + 2])
    return (
        char_index[words.starts[row_slice] - begin].tolist(),
        char_index[words.ends[row_slice] - begin].tolist(),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep an example only if it has the lowest id of its class in most of its MinHash buckets."""
    keyed = materialize(
        with_batch_columns(
            examples, F.col("text"), "keys array<bigint>", _compute_dedup_keys
        )
    )
    canonical_ids = (
        keyed.select("doc", "toxic", F.posexplode("keys"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("doc").alias("doc"))
        .groupBy("doc")
        .count()
        .filter(2 * F.col("count") > _NUM_DEDUP_KEYS)
    )
    return keyed.join(materialize_id_table(canonical_ids), "doc", "semi").select(
        "toxic", "text"
    )


def _compute_dedup_keys(texts: pa.Array) -> dict:
    shingle_hashes = shingles(tokenize_words(texts).hashes(), 5, whole_if_shorter=True)
    return {"keys": minhashes(shingle_hashes, _NUM_DEDUP_KEYS).tolist()}


def _distinct_words(texts: pa.Array) -> dict:
    words = tokenize_words(texts)
    distinct_indices, _ = words.tally()
    offsets = np.searchsorted(distinct_indices, words.offsets)
    return {"words": pa.ListArray.from_arrays(offsets, words.strings(distinct_indices))}


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit the full lexicon and its leave-one-out variants for a toxic and for a clean text.

    A word counts once per text. Only the informative words and a histogram of the counts are
    collected to the driver.
    """
    doc_freqs = materialize(
        with_batch_columns(
            examples, F.col("text"), "words array<string>", _distinct_words
        )
        .select(F.col("toxic").alias("label"), F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
    )
    histogram = collect_at_most(
        doc_freqs.groupBy("toxic", "clean").count(), MAX_LEXICON_WORDS, "counts"
    )
    toxic, clean, num_words = np.array(sorted(histogram), np.int64).reshape(-1, 3).T
    if not toxic.any() or not clean.any():
        return [Lexicon({}, 0.0, 1.0)] * 3

    prior = WordPrior.fit(toxic, clean, num_words)
    variants = (
        (toxic, clean),
        ((toxic - 1).clip(0), clean),
        (toxic, (clean - 1).clip(0)),
    )
    log_odds = np.array([prior.log_odds(*counts) for counts in variants])
    is_informative = np.abs(log_odds) >= _MIN_INFORMATIVE_LOG_ODDS
    cells = np.flatnonzero(is_informative.any(axis=0))
    cell_table = pa.table({"toxic": toxic[cells], "clean": clean[cells], "cell": cells})
    informative_words = doc_freqs.join(
        examples.sparkSession.createDataFrame(cell_table), ["toxic", "clean"]
    )
    word_cells = collect_at_most(
        informative_words.select("word", "cell"), MAX_LEXICON_WORDS, "telling words"
    )

    occurrences = num_words * toxic
    toxic_rate = (1 + occurrences[log_odds[0] >= _MIN_INFORMATIVE_LOG_ODDS].sum()) / (
        2 + occurrences.sum()
    )
    return [
        Lexicon(
            {word: scores[cell] for word, cell in word_cells if mask[cell]},
            log(1 - toxic_rate),
            toxic_rate,
        )
        for scores, mask in zip(log_odds.tolist(), is_informative)
    ]


def _fit_calibration(
    examples: DataFrame, toxic_lexicon: Lexicon, clean_lexicon: Lexicon
) -> Calibration:
    """Fit the calibration curve to each example's leave-one-out evidence.

    The evidence is collected as a log-scale histogram of at most a few hundred rows.
    """
    toxic, clean = (
        with_batch_columns(
            examples.filter(condition),
            F.col("text"),
            _PASSAGES_SCHEMA,
            lexicon.passages,
        )
        for condition, lexicon in (
            ("toxic", toxic_lexicon),
            ("not toxic", clean_lexicon),
        )
    )
    histogram = (
        toxic.union(clean)
        .groupBy(F.expm1(F.ceil(F.log1p("evidence") * 20) / 20))
        .agg(F.count_if("toxic"), F.count_if(~F.col("toxic")))
    )
    return Calibration.fit(
        *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
