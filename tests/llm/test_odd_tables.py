"""Every row-wise operator handles duplicate rows, null ids, column conflicts and empty tables."""

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import bpe
from shelfwatch.llm.byte_network import NetworkConfig
from shelfwatch.llm.decontamination import find_benchmark_items
from shelfwatch.llm.html_extraction import extract_main_text
from shelfwatch.llm.language import identify_language, train_language_model
from shelfwatch.llm.licenses import scan_licenses
from shelfwatch.llm.quality import fit_language_profiles, evaluate_quality
from shelfwatch.llm.secret_model import build_labelled_samples, train_secret_model
from shelfwatch.llm.secret_scan import find_secrets
from shelfwatch.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.frames import collect_rows


def toxicity(docs, _):
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    return score_toxicity(docs, train_toxicity_model(docs, labels))


OPERATORS = {
    "bpe": lambda docs, tokenizer: bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
    "secrets": lambda docs, _: find_secrets(
        docs, train_secret_model(build_labelled_samples(docs, per_kind=9))
    ),
    "quality": lambda docs, _: evaluate_quality(docs, fit_language_profiles(docs)),
    "language": lambda docs, _: identify_language(
        docs, train_language_model(docs, shape=NetworkConfig(steps=2))
    ),
    "leaks": lambda docs, _: find_benchmark_items(docs, docs, item_id_col="doc_id"),
    "licenses": lambda docs, _: scan_licenses(docs),
    "pages": lambda docs, _: extract_main_text(docs, html_col="text"),
    "toxicity": toxicity,
}

CONFLICTING_COLUMNS = """computed Score kept token_ids DECODED secrets n_words lang_pred contaminated toxic doc
    leaked_items detections passages evidence keys words counted sample turn""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_its_output_columns(
    spark, tokenizer, name
):
    base_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 80)], "north"
    )
    invalid_utf8_df = base_df.limit(1).withColumns(
        {"doc_id": F.lit(None), "text": F.expr("string(X'61FF')")}
    )
    input_df = (
        base_df.union(base_df)
        .union(invalid_utf8_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))
    )
    result = OPERATORS[name](input_df, tokenizer)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    rows = sorted(
        collect_rows(result.drop("text")),
        key=lambda row: row["doc_id"] is None or -row["doc_id"],
    )
    assert len(rows) == 17 and rows[0:-1:2] == rows[1::2]
    assert all(row["computed"] == row["turn"] == "own" for row in rows)

    empty_result = OPERATORS[name](input_df.filter("doc_id < 0"), tokenizer)
    assert empty_result.dtypes == result.dtypes and not collect_rows(empty_result)
