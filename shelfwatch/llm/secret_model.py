"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Each class has a first-order Markov chain over the key alphabet. A string's score is the mean
per-character log-likelihood ratio of the two chains. Counting and scoring use only built-in Spark
expressions.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.array_expressions import let
from shelfwatch.llm.frames import text_or_empty

ALPHABET = string.ascii_letters + string.digits + "+/_-"
KEY_CHARACTER = "[A-Za-z0-9+/_-]"

_CODES = 128
_BEFORE_FIRST = ord("^")

# Samples never cover every transition, so each chain backs off to unigrams with this weight.
_BACKOFF_WEIGHT = 0.2

# Words commonly found in source code identifiers, config keys and paths.
_IDENTIFIER_WORDS = """
    abstract access account action adapter address application argument array attribute background
    base batch buffer builder button cache callback channel check child class client column command
    component config connection container content context controller count create current customer
    data default delete description directory display document download element engine environment
    error event exception execute export factory field file filter format function generate get
    global group handler header helper image implementation index information initialize input
    instance interface internal item job key language layout length library listener load local
    manager mapping maximum message method model module name network node number object option
    output package page parameter parent path position private process product project property
    provider public query queue reader record reference register remove repository request resource
    response result schema search security service session set settings size source standard start
    state static status storage stream string system table target template test thread timeout
    transaction type update user utility validate value version view window worker wrapper zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios, indexed by ``a * 128 + b`` for the ASCII transition ``a`` to ``b``."""

    log_ratios: np.ndarray

    def table(self) -> Column:
        """Return the ratios as an array column. One string is constant-folded and cheap to send."""
        serialized = ",".join(f"{ratio:.4g}" for ratio in self.log_ratios)
        return F.split(F.lit(serialized), ",").cast("array<double>")


def mean_log_ratio(candidate: Column, table: Column) -> Column:
    """Score a non-empty string over ``ALPHABET`` using a model's lookup ``table``."""
    total = F.aggregate(
        _extract_transitions(candidate), F.lit(0.0), lambda acc, i: acc + table[i]
    )
    return total / F.length(candidate)


def train_secret_model(
    samples: DataFrame,
    *,
    sample_col: str = "sample",
    label_col: str = "is_random",
    presumed_col: str = "is_presumed",
) -> SecretModel:
    """Train on the transition counts of all labelled samples. Only counts reach the driver.

    Characters outside ``ALPHABET`` and rows with a null sample or label are skipped. Each chain
    backs off to its class's unigram distribution, which is uniform if the class has no samples.

    The optional ``presumed_col`` flags weakly labelled samples. All are counted, but their total
    weight is capped at that of the confirmed samples in their class, if any. Otherwise a large
    vocabulary would outweigh the identifiers, causing them to be misclassified as random.
    """
    cleaned = F.regexp_replace(text_or_empty(sample_col), f"[^{KEY_CHARACTER[1:]}", "")
    label = F.col(label_col).cast("boolean")
    presumed_flag = (
        F.col(presumed_col).cast("boolean")
        if presumed_col in samples.columns
        else F.lit(False)
    )
    counts_df = (
        samples.select(cleaned, label, presumed_flag.eqNullSafe(True))
        .toDF("sample", "random", "presumed")
        .filter("random is not null and sample != ''")
        .select(
            "random",
            "presumed",
            F.explode(_extract_transitions(F.col("sample"))).alias("transition"),
        )
        .groupBy("random", "presumed", "transition")
        .count()
    )
    counts = np.zeros((2, 2, _CODES * _CODES))
    for random, presumed, transition, count in counts_df.collect():
        counts[int(random), int(presumed), transition] = count
    ordinary, random = (
        _transition_log_probs(_pool_counts(*class_counts).reshape(_CODES, _CODES))
        for class_counts in counts
    )
    return SecretModel((random - ordinary).ravel())


def build_labelled_samples(
    docs: DataFrame, *, text_col: str = "text", per_kind: int = 5_000
) -> DataFrame:
    """Build training rows (``sample``, ``is_random``, ``is_presumed``) for an unlabelled corpus.

    Positives are ``per_kind`` hashes in each common key encoding. Negatives are ``per_kind``
    identifiers in each naming style, placeholders such as ``xxxxxxxx``, and the distinct corpus
    words. The corpus words capture the spelling of its languages and are only weakly labelled.
    """

    def add_labels(
        samples: DataFrame, *, random: bool, presumed: bool = False
    ) -> DataFrame:
        return samples.withColumns(
            {"is_random": F.lit(random), "is_presumed": F.lit(presumed)}
        )

    spark = docs.sparkSession
    return (
        add_labels(_generate_random_strings(spark, per_kind), random=True)
        .union(add_labels(_generate_identifiers(spark, per_kind), random=False))
        .union(
            add_labels(
                _extract_corpus_words(docs, text_col), random=False, presumed=True
            )
        )
    )


def _extract_transitions(sample: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        def encode_bigram(code: Column, i: Column) -> Column:
            return F.coalesce(F.get(codes, i - 1), F.lit(_BEFORE_FIRST)) * _CODES + code

        return F.transform(codes, encode_bigram)

    return let(
        F.transform(F.split(sample, ""), lambda char: F.ascii(char)), encode_bigrams
    )


def _pool_counts(confirmed: np.ndarray, presumed: np.ndarray) -> np.ndarray:
    weight = (
        confirmed.sum() / presumed.sum() if 0 < confirmed.sum() < presumed.sum() else 1
    )
    return confirmed + weight * presumed


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    alphabet_codes = [ord(char) for char in ALPHABET]
    bigram_counts = counts[:, alphabet_codes]
    unigram_probs = (bigram_counts.sum(axis=0) + 1) / (
        bigram_counts.sum() + len(alphabet_codes)
    )
    smoothed = (
        bigram_counts
        + (1 + _BACKOFF_WEIGHT * bigram_counts.sum(axis=1, keepdims=True))
        * unigram_probs
    )
    log_probs = np.zeros_like(counts)
    log_probs[:, alphabet_codes] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return log_probs


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.replace(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    encodings = (
        digest,
        F.upper(digest),
        base64,
        url_safe,
        F.upper(base62),
        F.lower(base62),
    )
    return spark.range(count).select(F.explode(F.array(*encodings)).alias("sample"))


def _generate_identifiers(spark: SparkSession, count: int) -> DataFrame:
    def hash_to_bucket(salt: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n_buckets)).cast("int")

    vocab = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    words = [vocab[hash_to_bucket(salt, len(_IDENTIFIER_WORDS))] for salt in range(3)]
    capitalised = [F.initcap(word) for word in words]
    date_str = F.date_format(
        F.date_add(F.lit("2000-01-01").cast("date"), hash_to_bucket(3, 10_000)),
        "yyyy-MM-dd",
    )
    styles = (
        F.concat(*capitalised),
        F.concat(words[0], *capitalised[1:]),
        F.concat(words[0], capitalised[1], hash_to_bucket(4, 65).cast("string")),
        F.concat_ws("_", *words),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("-", *words[1:], date_str),
        F.concat_ws("-", *capitalised[1:]),
        F.concat_ws(
            "/",
            F.lit(""),
            words[0],
            F.concat(F.lit("v"), hash_to_bucket(5, 4)),
            *words[1:],
        ),
        F.repeat(
            F.substring(F.lit(ALPHABET), hash_to_bucket(6, len(ALPHABET)) + 1, 1), 8
        ),
    )
    return spark.range(count).select(F.explode(F.array(*styles)).alias("sample"))


def _extract_corpus_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Extract the distinct lowercase, uppercase and title-case words in the corpus."""
    word_pattern = F.lit(
        f"(?<!{KEY_CHARACTER})(?:[A-Z]?[a-z]+|[A-Z]+)(?!{KEY_CHARACTER})"
    )
    words = F.regexp_extract_all(text_or_empty(text_col), word_pattern, 0)
    return docs.select(F.explode(words).alias("sample")).distinct()
