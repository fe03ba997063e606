"""Queries that run each operator with production settings on a full table in a data directory.

Each query returns one row per document or page, with long outputs replaced by their hashes.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, url_filter
from shelfwatch.llm.decontamination import find_benchmark_items
from shelfwatch.llm.html_extraction import extract_main_text
from shelfwatch.llm.language import identify_language, train_language_model
from shelfwatch.llm.license_signatures import NAME, SIGNATURES, Signature
from shelfwatch.llm.licenses import scan_licenses
from shelfwatch.llm.near_duplicates import group_near_duplicates
from shelfwatch.llm.quality import fit_language_profiles, evaluate_quality
from shelfwatch.llm.secret_model import build_labelled_samples, train_secret_model
from shelfwatch.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from shelfwatch.llm.toxicity import score_toxicity, train_toxicity_model

VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7

# Site policy rules as (action, host, path).
SITE_POLICY = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Every occurrence of these phrases is reported, even if a longer signature suppresses it.
WATCHED_PHRASES = (
    Signature("mit", NAME, "mit", "under the mit license"),
    Signature("apache-2", NAME, "apache", "apache license version 2"),
    Signature("cc-by-nc", NAME, "nc", "cc by nc"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Load the 50,000-token byte-level BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.BpeTokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both outputs."""
    docs = read_table(spark, data_dir, "documents")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, load_default_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, both known patterns and random strings."""
    docs = read_table(spark, data_dir, "documents")
    findings_df = find_secrets(docs, train_secret_model(build_labelled_samples(docs)))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast(
            "bigint"
        )

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
    return findings_df.select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND).alias("n_random"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site policy, falling back to the default rules."""
    policy = F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in SITE_POLICY)))
    site_rules = url_filter.compile_site_rules(
        spark.range(1).select(policy).toDF("action", "host", "path")
    )
    rules = site_rules.union(url_filter.compile_default_rules(spark))
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), rules
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "nearest_lang",
        "char_distance",
        "word_distance",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(5) == 0
    )
    model = train_language_model(docs.filter("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and maximum containment."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size("leaked_items").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaked_items.containment"), F.lit(0.0)).alias(
            "containment"
        ),
        F.array_join(F.col("leaked_items.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and locate matches of ``WATCHED_PHRASES``."""
    docs = read_table(spark, data_dir, "documents")
    watched_matches = F.filter(
        "detections", lambda match: match["rule"] < len(WATCHED_PHRASES)
    )

    def format_labels(*label_cols: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*label_cols))), ",")

    return (
        scan_licenses(docs, WATCHED_PHRASES + SIGNATURES)
        .withColumn("watched", watched_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("watched").cast("bigint").alias("n_base"),
            F.array_min("watched.first_word").alias("first_word"),
            F.array_max("watched.first_word").alias("last_word"),
            format_labels("watched.label").alias("base_labels"),
            format_labels("watched.label", "licenses").alias("labels"),
            F.col("license_score").alias("score"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
