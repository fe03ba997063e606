"""Each stage's filtering or redaction is applied, and clean documents pass through unchanged."""

import corpus_pipeline
from tests.llm.support import create_documents_df, collect_by_doc_id, generate_text
from tests.support.frames import create_df

BENCHMARK_TEXT = generate_text("item", 25)


def run_pipeline(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, [{"item_id": 1, "text": BENCHMARK_TEXT}], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_filters_documents_and_redacts_secrets(
    spark, tmp_path, library_tokenizer
):
    languages = ["north", "south"] * 10
    clean_texts = [
        generate_text(n, 150, language) for n, language in enumerate(languages)
    ]
    # The password is made up for the test.
    text_with_secret = f"{generate_text('own', 90)} password=q7Zk2Vx9Lm4Rt8Yw"
    dropped_texts = [
        None,
        "",
        "404",
        clean_texts[0],
        f"{clean_texts[2]} again",
        f"{generate_text('x', 300)} {BENCHMARK_TEXT}",
    ]
    docs = create_documents_df(
        spark,
        [*clean_texts, text_with_secret, *dropped_texts],
        languages + ["north", None] * 4,
    )
    docs = docs.union(docs.filter("doc_id = 5")).selectExpr(
        "*", "0 as score", "1 as row", "2 as kept"
    )
    rows = collect_by_doc_id(run_pipeline(spark, tmp_path, docs))
    decoded_texts = [library_tokenizer.decode(row["token_ids"]) for row in rows]
    assert decoded_texts == [
        *clean_texts,
        f"{generate_text('own', 90)} password=[SECRET]",
    ]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_empty_input_returns_no_rows_and_preserves_schema(spark, tmp_path):
    docs = create_documents_df(spark, [])
    assert run_pipeline(spark, tmp_path, docs).isEmpty()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_documents_df(spark, ["words", "404", None])
    assert collect_by_doc_id(
        corpus_pipeline.keep_identified_languages(spark, docs, ""), "text"
    ) == ["words"]
