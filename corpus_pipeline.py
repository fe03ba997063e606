"""Five-stage pipeline that cleans raw documents and tokenizes them for training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

The data directory must contain ``documents.parquet`` and ``benchmark.parquet``. Each stage reads
the previous stage's output, and all but the last preserve the input columns. Every stage accepts
an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe
from shelfwatch.llm.decontamination import find_benchmark_items
from shelfwatch.llm.language import LETTER, identify_language, train_language_model
from shelfwatch.llm.near_duplicates import drop_near_duplicates
from shelfwatch.llm.queries import load_default_tokenizer, read_table
from shelfwatch.llm.secret_model import build_labelled_samples, train_secret_model
from shelfwatch.llm.secret_scan import mask_secrets
from shelfwatch.session import build_session
from shelfwatch.sources.scratch import scratch_scope, temporary_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language.

    The model is trained on the ``lang`` column. If there are no labels, every document that
    contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    scored_df = identify_language(_pack_rows(docs), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Documents without words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = find_benchmark_items(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select("row.*")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and recompute ``n_chars``. Keeps all rows and preserves nulls."""
    masked_df = mask_secrets(docs, train_secret_model(build_labelled_samples(docs)))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip. Null text has no tokens."""
    return bpe.round_trip(docs, load_default_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_found_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory.

    Stage outputs are retained until the application exits. A stage's scratch tables are deleted
    when that stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = temporary_path(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so columns added by an operator cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
