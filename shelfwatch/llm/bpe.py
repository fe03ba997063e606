"""Byte-level BPE encoding and decoding, backed by a tokenization automaton.

Both are row-wise transformations that need no shuffle. The automaton is compiled once and shipped
to the executors; its size depends on the vocabulary, not on the data volume.
"""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import with_batch_columns, text_or_empty
from shelfwatch.llm.pretokenizer import Pretokenizer
from shelfwatch.llm.token_automaton import Merge, TokenAutomaton
from shelfwatch.llm.words import Ragged, counts_to_offsets


class BpeTokenizer:
    """A compiled BPE tokenizer. Added tokens are encoded as single tokens wherever they occur."""

    def __init__(
        self,
        token_ids: Mapping[bytes, int],
        merges: Sequence[Merge],
        added_tokens: Mapping[str, int] | None = None,
    ):
        added = {
            text.encode(): token_id
            for text, token_id in (added_tokens or {}).items()
            if text
        }
        self._added_words = pa.array(list(added), pa.large_binary())
        self._added_ids = pa.array(
            [[token_id] for token_id in added.values()], pa.list_(pa.int32())
        )
        self._pretokenizer = Pretokenizer(added)
        self._automaton = TokenAutomaton(token_ids, merges)
        id_to_token = {
            token_id: token for token, token_id in (*token_ids.items(), *added.items())
        }
        self._labels = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Load a ``tokenizers`` JSON file. Only plain byte-level BPE models are accepted."""
        return cls(*_read_vocabulary(path))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct word once per batch."""
        words, offsets = self._pretokenizer.split(texts)
        num_added = len(self._added_words)
        dict_array = pa.concat_arrays([self._added_words, words]).dictionary_encode()
        encoded = self._automaton.encode(
            Ragged.from_binary(dict_array.dictionary[num_added:])
        )
        bpe_ids = pa.ListArray.from_arrays(encoded.offsets, encoded.values)
        ids_by_word = pa.concat_arrays([self._added_ids, bpe_ids]).take(
            dict_array.indices[num_added:]
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Concatenate the token bytes for each list of ids and decode them as UTF-8."""
        empty_id = len(self._labels) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        tokens = Ragged.from_binary(
            self._labels.take(np.where(ids < 0, empty_id, ids.clip(0, empty_id)))
        )
        offsets = tokens.offsets[
            counts_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        text_bytes = Ragged(tokens.values, offsets).to_binary()
        return [content.decode(errors="replace") for content in text_bytes.to_pylist()]


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text. Null or empty text yields an empty array.

    All rows are preserved, including duplicates. An existing ``token_ids`` column is overwritten.
    """
    return with_batch_columns(
        docs,
        text_or_empty(text_col),
        "token_ids array<int>",
        lambda texts: {"token_ids": tokenizer.encode(texts)},
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of token ids, including added tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. All rows are preserved. An existing ``decoded`` column is overwritten.
    """
    return with_batch_columns(
        df,
        F.coalesce(F.col(ids_col), F.array().cast("array<int>")),
        "decoded string",
        lambda id_lists: {"decoded": tokenizer.decode(id_lists)},
    )


def round_trip(
    docs: DataFrame, tokenizer: BpeTokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    schema = "token_ids array<int>, decoded string"
    return with_batch_columns(docs, text_or_empty(text_col), schema, encode_and_decode)


def _read_vocabulary(
    path: str | Path,
) -> tuple[dict[bytes, int], list[Merge], dict[str, int]]:
    """Read the token ids, merges and added tokens from a tokenizer JSON file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_spec(spec)
    char_to_byte = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}

    def to_bytes(token: str) -> bytes:
        return bytes(map(char_to_byte.__getitem__, token))

    model = spec["model"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    token_ids = {
        to_bytes(text): i for text, i in model["vocab"].items() if text not in added
    }
    return (
        token_ids,
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        added,
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 is unchanged; others start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
