"""Test benchmark contamination detection against a brute-force item-document comparison."""

import random
import re

from pyspark.sql import functions as F

from shelfwatch.llm import queries
from shelfwatch.llm.decontamination import find_benchmark_items
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
    word_ngrams,
)
from tests.support.frames import create_df

ITEM_SCHEMA = "item_id bigint, text string"


def expected_containment(texts, items) -> list[list[dict]]:
    def get_shingles(text):
        return set(word_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5))

    shingles_by_item = {item["item_id"]: get_shingles(item["text"]) for item in items}
    return [
        [
            {
                "item_id": item_id,
                "containment": len(item_shingles & doc_shingles) / len(item_shingles),
            }
            for item_id, item_shingles in sorted(shingles_by_item.items())
            if item_shingles
            and 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
        ]
        for doc_shingles in map(get_shingles, texts)
    ]


def test_corpus_contamination_matches_brute_force(spark, corpus):
    docs = sorted(corpus.rows("documents"), key=lambda row: row["doc_id"])
    expected = expected_containment(
        [row["text"] for row in docs], corpus.rows("benchmark")
    )
    actual = collect_by_doc_id(queries.benchmark_leaks(spark, corpus.path))
    assert any(expected) and [row["contaminated"] for row in actual] == list(
        map(bool, expected)
    )
    expected_ids = [
        ",".join(str(item["item_id"]) for item in items) for items in expected
    ]
    assert [row["items"] for row in actual] == expected_ids


def test_finds_full_partial_and_split_items_of_varying_size(spark):
    rng = random.Random(3)
    sizes = [0, 4, 5, 6, 9, 20, 33, 64, 150, 900, 3_000]
    items = [
        {"item_id": n, "text": generate_text(f"item {n}", size)}
        for n, size in enumerate(sizes)
    ]
    items += [
        items[5],
        {"item_id": 50, "text": None},
        {"item_id": 51, "text": items[6]["text"]},
    ]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text('long', 150_000)} {items[2]['text']}"]
    for item in items[:11] * 12:
        words = item["text"].split()
        prefix = words[: round(len(words) * rng.choice([1, 1, 0.9, 0.8, 0.77, 0.7]))]
        split_at = rng.choice([0, rng.randrange(len(prefix) + 1)])
        filler = [
            generate_text(rng.random(), rng.choice([0, 7, 400])) for _ in range(2)
        ]
        texts.append(
            " ".join(
                [filler[0], *prefix[split_at:], filler[1], "“", *prefix[:split_at]]
            ).upper()
        )
    docs_df = create_documents_df(spark, texts)
    items_df = create_df(spark, items, ITEM_SCHEMA)
    expected = expected_containment(texts, items)
    assert 40 < sum(map(bool, expected)) < len(texts) - 40
    for block_bytes in (1 << 20, 8_000):
        result_df = find_benchmark_items(docs_df, items_df, block_bytes=block_bytes)
        assert collect_by_doc_id(result_df, "leaked_items") == expected


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs_df = create_documents_df(spark, [generate_text(1, 30)])
    for items, expected in (([], False), ([{"text": generate_text(1, 20)}], True)):
        result_df = find_benchmark_items(docs_df, create_df(spark, items, ITEM_SCHEMA))
        assert collect_by_doc_id(result_df, "contaminated") == [expected]


def test_large_benchmark_does_not_rescan_documents_per_block(spark):
    items = [{"item_id": n, "text": generate_text(f"item {n}", 30)} for n in range(60)]
    texts = [f"{generate_text(n, 50)} {items[n]['text']}" for n in range(10)] + [
        generate_text(10, 50)
    ]
    read_count = spark.sparkContext.accumulator(0)

    def record_read(text):
        read_count.add(1)
        return text

    docs_df = create_documents_df(spark, texts).withColumn(
        "text", F.udf(record_read).asNondeterministic()("text")
    )
    result_df = find_benchmark_items(
        docs_df, create_df(spark, items, ITEM_SCHEMA), block_bytes=1_000
    )
    assert collect_by_doc_id(result_df, "leaked_items") == expected_containment(
        texts, items
    )
    assert read_count.value <= 3 * len(texts)


def test_finds_all_matches_when_many_items_and_documents_share_a_passage(spark):
    shared_passage = generate_text("common", 20)
    items = [
        {"item_id": n, "text": f"{shared_passage} {generate_text(n, n % 9)}"}
        for n in range(300)
    ]
    items += [{"item_id": n, "text": generate_text(n, 30_000)} for n in range(300, 304)]
    texts = [f"{generate_text(f'text {n}', 9)} {items[n]['text']}" for n in range(300)]
    texts += [texts[0], " ".join(item["text"] for item in items)]
    docs_df = create_documents_df(spark, texts)
    items_df = create_df(spark, items, ITEM_SCHEMA)
    result_df = find_benchmark_items(docs_df, items_df, block_bytes=100_000)
    assert collect_by_doc_id(result_df, "leaked_items") == expected_containment(
        texts, items
    )


def test_join_handles_short_unmatched_and_null_id_items(spark):
    docs_df = create_documents_df(spark, [generate_text(1, 30), None])
    null_id_matches = [{"item_id": None, "containment": 1.0}]
    for text, expected in (
        (generate_text(1, 4), []),
        (generate_text(2, 20), []),
        (generate_text(1, 20), null_id_matches),
    ):
        result_df = find_benchmark_items(
            docs_df, create_df(spark, [{"text": text}], ITEM_SCHEMA), block_bytes=9
        )
        assert collect_by_doc_id(result_df, "leaked_items") == [expected, []]
