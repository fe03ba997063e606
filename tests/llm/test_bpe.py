"""Test the BPE automaton against sequential pair merging and the tokenizers library."""

import os
import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import bpe, queries
from shelfwatch.llm.pretokenizer import Pretokenizer
from shelfwatch.llm.token_automaton import TokenAutomaton
from shelfwatch.llm.words import Ragged
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, collect_by_doc_id
from tests.support.frames import create_df


def apply_merges_sequentially(word: bytes, merges) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if (tokens[pos], tokens[pos + 1]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("abc"),
)
def test_automaton_matches_sequential_merges(index_pairs, word):
    tokens, merges = [b"a", b"b", b"c"], []
    for index_pair in index_pairs:
        pair = tuple(tokens[index % len(tokens)] for index in index_pair)
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 30:
            merges.append(pair)
            tokens.append(b"".join(pair))
    automaton = TokenAutomaton({token: n for n, token in enumerate(tokens)}, merges)
    words = [word.encode(), b"", b"".join(tokens), tokens[-1] * 3]
    expected = [apply_merges_sequentially(text, merges) for text in words]
    # Vary the batch size to cover scalar, partly vectorised and fully vectorised encoding.
    for copies in (1, 12, 30):
        token_ids = automaton.encode(Ragged.from_binary(pa.array(words * copies)))
        assert [
            [tokens[n] for n in token_ids[row]] for row in range(len(token_ids))
        ] == expected * copies


def test_out_of_vocabulary_byte_raises():
    with pytest.raises(ValueError, match="lacks byte 98"):
        bpe.BpeTokenizer({b"a": 0}, []).encode(pa.array(["ab"]))


TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "aaaa",
    "00",
    "==",
    "é",
    "\xa0",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    )
)
def test_encoding_matches_library_for_arbitrary_text(
    tokenizer, library_tokenizer, fragments
):
    text = "".join(fragments)
    ids = tokenizer.encode(pa.array([text]))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert tokenizer.decode(ids) == [text]


def test_pretokenizer_matches_regex_regardless_of_adjacent_texts():
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'sré e\u2003.1", repeat=size)
    ]
    random.Random(0).shuffle(texts)
    words, offsets = Pretokenizer().split(pa.array(texts))
    actual = pa.ListArray.from_arrays(offsets, words.cast(pa.string()))
    assert actual.to_pylist() == list(map(regex.compile(pattern).findall, texts))


def test_encodes_long_words_and_added_token_split_across_texts(
    tokenizer, library_tokenizer
):
    dna_sequence = "".join(random.Random(1).choices("acgt", k=100_000))
    texts = [
        dna_sequence,
        "-" * 30_000,
        "漢字" * 5_000,
        "a  <|endof",
        "text|>",
        "",
        "  <|endoftext|>'s",
    ]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]
    assert tokenizer.encode(pa.array([], pa.string())).to_pylist() == []


def test_word_splitting_matches_library_across_unicode_scripts(
    tokenizer, library_tokenizer
):
    """The ``'s`` suffix is one word after a letter or digit; a symbol absorbs its apostrophe."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    chunks = (
        code_points[start : start + 128] for start in range(0, len(code_points), 128)
    )
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in chunk) for chunk in chunks
    ]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    for ids, encoding in zip(
        tokenizer.encode(pa.array(texts)).to_pylist(), expected, strict=True
    ):
        assert ids == encoding.ids


def test_edge_case_texts_round_trip(spark, tokenizer, library_tokenizer):
    rows = collect_by_doc_id(
        bpe.decode(
            bpe.encode(create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer),
            tokenizer,
        )
    )
    for text, row in zip(EDGE_CASE_TEXTS, rows, strict=True):
        assert row["token_ids"] == library_tokenizer.encode(text or "").ids
        assert row["decoded"] == (text or "")


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(
    spark, tokenizer, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("\U0001f600").ids[:1]
    id_lists = [None, [], [64, None, -1, 99_999, 65], partial_char_ids, [50_256]]
    rows = [{"doc_id": n, "token_ids": ids} for n, ids in enumerate(id_lists)]
    decoded_df = bpe.decode(
        create_df(spark, rows, "doc_id int, token_ids array<int>"), tokenizer
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [
        "",
        "",
        "ab",
        "\ufffd",
        "<|endoftext|>",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_corpus_digests_match_library(spark, corpus, library_tokenizer):
    actual = {
        row["doc_id"]: row
        for row in collect_by_doc_id(queries.bpe_round_trip(spark, corpus.path))
    }
    for doc in corpus.rows("documents"):
        ids = library_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(doc["text"].encode()).hexdigest(),
        }
