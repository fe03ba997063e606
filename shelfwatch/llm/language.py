"""Language identification with a byte-level convolutional network trained on labelled documents."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.byte_network import ByteNetwork, NetworkConfig, split_into_windows
from shelfwatch.llm.frames import (
    with_batch_columns,
    collect_at_most,
    sample_excerpt,
    lottery,
    text_or_empty,
)
from shelfwatch.llm.words import Ragged

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 1_000

_OVERSAMPLING_FACTOR = 1.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> dict:
        """Predict each text's language from the length-weighted mean of window probabilities."""
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_idx, lengths = split_into_windows(
            _to_lowercase_bytes(texts), self.network.shape
        )
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores, text_idx, self.network.probabilities(windows) * lengths[:, None]
        )
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        predicted_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        confidence = scores.max(axis=1) / np.where(
            has_letter, scores.sum(axis=1), np.inf
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted_idx),
            "score": confidence.round(4),
        }


def train_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 40_000,
    shape: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a classifier on at most ``max_examples`` excerpts, with an equal quota per language.

    Texts are sampled by content hash before any shuffle, and each contributes one excerpt of two
    windows. Duplicate texts produce identical excerpts, which are deduplicated. Rows with a null
    language or no letters are ignored. The model is independent of row order and partitioning.
    """
    docs = labelled_df.select(F.col(lang_col).cast("string"), text_or_empty(text_col))
    docs = docs.toDF("lang", "text").filter("lang is not null")
    counts_by_lang = dict(
        collect_at_most(docs.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    quota = max(1, max_examples // max(1, len(counts_by_lang)))
    doc_count = F.from_json(F.lit(json.dumps(counts_by_lang)), "map<string, bigint>")[
        F.col("lang")
    ]
    sampling_window = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    examples = (
        docs.filter(lottery("text") * doc_count < _OVERSAMPLING_FACTOR * quota)
        .withColumn("text", sample_excerpt("text", 2 * shape.window))
        .filter(F.col("text").rlike(LETTER))
        .distinct()
        .withColumn("turn", F.row_number().over(sampling_window))
        .filter(F.col("turn") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )
    if not examples.num_rows:
        return LanguageModel((), None)

    labels = examples["lang"].combine_chunks().dictionary_encode()
    windows, text_idx, lengths = split_into_windows(
        _to_lowercase_bytes(examples["text"].combine_chunks()), shape
    )
    train_mask = (lengths >= shape.window // 4) | (np.diff(text_idx, prepend=-1) > 0)
    network = ByteNetwork(len(labels.dictionary), shape)
    network.train(windows[train_mask], labels.indices.to_numpy()[text_idx[train_mask]])
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each text (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    is untrained. Ties resolve to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with either name are replaced. No shuffle is required.
    """
    return with_batch_columns(
        docs, text_or_empty(text_col), "lang_pred string, score double", model.predict
    )


def _to_lowercase_bytes(texts: pa.Array) -> Ragged:
    return Ragged.from_binary(pc.utf8_lower(texts))
