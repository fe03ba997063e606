"""Detect and mask keys, tokens and passwords using built-in expressions, without a shuffle."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.array_expressions import (
    let,
    find_matches_with_offsets,
    exclusive_scan,
)
from shelfwatch.llm.frames import text_or_empty
from shelfwatch.llm.secret_model import KEY_CHARACTER, SecretModel, mean_log_ratio


class SecretPattern(NamedTuple):
    """A regex rule that flags a secret regardless of score if ``value_group`` is long enough."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


# Credential assignments, AWS access key IDs and long hex strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text_col: str = "text",
    min_length: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, value_start)`` findings in the full text.

    A finding either matches one of the ``SECRET_PATTERNS`` or has kind ``random``: a run of at
    least ``min_length`` key characters with a model score of at least ``min_score``. Offsets are
    zero-based code points with exclusive ends; the secret value begins at ``value_start``. Findings
    of different kinds may overlap. They are sorted by start offset, then by pattern order.

    Null or empty text has no findings. All rows are preserved, and an existing ``secrets`` column
    is overwritten.
    """
    findings = _detect_secrets(text_or_empty(text_col), model, min_length, min_score)
    return docs.withColumn("secrets", findings)


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text_col: str = "text",
    mask: str = "[SECRET]",
    **options,
) -> DataFrame:
    """Replace each secret reported by ``find_secrets`` with ``mask``, leaving the rest unchanged.

    Overlapping or adjacent secrets are merged into one mask. In an assignment, only the value is
    masked. Text with no findings, including null text, is returned unchanged.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    masked_text = let(
        F.col("secrets"),
        lambda findings: F.when(F.size(findings) == 0, F.col("text")).otherwise(
            _apply_mask(text_or_empty("text"), findings, mask)
        ),
    )
    findings_df = find_secrets(wrapped_df, model, **options)
    return findings_df.select(
        F.col("row").withField(text_col, masked_text).alias("row")
    ).select("row.*")


def _detect_secrets(
    text: Column, model: SecretModel, min_length: int, min_score: float
) -> Column:
    rules = [
        *SECRET_PATTERNS,
        SecretPattern(RANDOM_KIND, f"{KEY_CHARACTER}{{{min_length},}}"),
    ]

    def apply_rule(bindings: Column, rank: int, rule: SecretPattern) -> Column:
        def get_value_length(match: Column) -> Column:
            return F.length(
                F.regexp_extract(match["content"], rule.pattern, rule.value_group)
            )

        def is_secret(match: Column) -> Column:
            if rule.kind == RANDOM_KIND:
                return mean_log_ratio(match["content"], bindings["table"]) >= min_score
            return get_value_length(match) >= rule.min_value_length

        def build_finding(match: Column) -> Column:
            end = match["start"] + F.length(match["content"])
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                end.alias("end"),
                (end - get_value_length(match)).alias("value_start"),
            )

        matches = find_matches_with_offsets(bindings["text"], rule.pattern)
        return F.transform(F.filter(matches, is_secret), build_finding)

    def apply_all_rules(bindings: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(
                    apply_rule(bindings, *ranked_rule)
                    for ranked_rule in enumerate(rules)
                )
            )
        )

    fields = ("kind", "start", "end", "value_start")
    sorted_findings = let(
        F.struct(text.alias("text"), model.table().alias("table")), apply_all_rules
    )
    return F.transform(
        sorted_findings,
        lambda finding: F.struct(*(finding[f].alias(f) for f in fields)),
    )


def _apply_mask(text: Column, secrets: Column, mask: str) -> Column:
    """Join the non-secret segments with ``mask``. Slicing a character array keeps this linear."""

    def rebuild_text(
        characters: Column, spans: Column, prev_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            starts_new_mask = (i == 0) | (span["start"] > prev_max_ends[i])
            return F.when(
                starts_new_mask,
                F.concat(slice_text(prev_max_ends[i], span["start"]), F.lit(mask)),
            )

        suffix = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def mask_spans(spans: Column) -> Column:
        inputs = F.struct(
            F.regexp_extract_all(text, F.lit("(?s)."), 0).alias("characters"),
            exclusive_scan(spans["end"], lambda acc, end: F.greatest(acc, end)).alias(
                "covered_to"
            ),
        )
        return let(
            inputs,
            lambda bindings: rebuild_text(
                bindings["characters"], spans, bindings["covered_to"]
            ),
        )

    def get_value_span(finding: Column) -> Column:
        return F.struct(
            finding["value_start"].alias("start"), finding["end"].alias("end")
        )

    return let(F.sort_array(F.transform(secrets, get_value_span)), mask_spans)
