"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame

from tests.support.frames import create_df, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 30",
    "\x00nul\x1c\x85\xa0\u2028 \U0001f600 Ünï İß 漢字 e\u0301",
    "y" * 5_000,
]

SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ci ón os as ra ue do mi ñ ja".split(),
    "east": "ко ра ни ст ов ле ды ми на то".split(),
}


def generate_text(seed, n_words: int, language: str = "north") -> str:
    """Generate deterministic sentences of synthetic words, with short words the most frequent."""
    rng = random.Random(f"{seed} {language}")

    def generate_word(pos: int) -> str:
        word = "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        return word.capitalize() if pos % 12 == 0 else word + "." * (pos % 12 == 11)

    return " ".join(map(generate_word, range(n_words)))


def create_documents_df(spark, texts, lang=None) -> DataFrame:
    """Create documents with each text's index as its ID. ``lang`` is a single value or a list."""
    languages = lang if isinstance(lang, list) else [lang] * len(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": language,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, (text, language) in enumerate(zip(texts, languages))
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> list:
    """Collect rows sorted by ``doc_id``, returning only the values of ``column`` if given."""
    rows = sorted(collect_rows(df), key=lambda row: row["doc_id"])
    return [row[column] for row in rows] if column else rows


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
