"""Prefix filtering to split large clusters of similar sets (e.g. templated pages) into small groups.

A cluster's shingles share one ordering: non-pivot shingles by ascending frequency, then the pivot's.
The overlap of two sets is bounded by the length of either suffix from their first common shingle.
To reach similarity ``t``, that suffix must cover a fraction ``t`` of the larger set and
``2t / (1 + t)`` of the smaller, as in Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008). Comparing only sets that share a prefix shingle therefore misses no matches.

All pivot shingles are treated as one token, so the template itself is never exploded or shuffled.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.words import Ragged
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize

_MEMBER_COLUMNS = ("neighbourhood", "member", "n_shingles", "settled")


def group_by_prefix(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Group members so that every similar pair shares a group, unless both are ``settled``.

    ``members`` has one row per ``member``: ``neighbourhood``, ``n_shingles``, ``settled``, and the
    packed ``shingles`` and ``pivot_shingles``. The output drops the last two and adds ``group``.
    As in the input, ``settled`` members only need to be compared with unsettled ones.
    """
    prefixes = materialize(_extract_prefixes(members, threshold))
    groups = (
        prefixes.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.count_if("as_smaller").alias("smaller"),
            F.count_if(~F.col("settled")).alias("unsettled"),
            F.bit_xor(F.xxhash64("member", "as_smaller")).alias("membership"),
        )
        .filter("size > 1 and smaller > 0 and unsettled > 0")
        # Deduplicate groups: every shingle of a shared passage yields the same members.
        .groupBy("membership", "size", "smaller", "unsettled")
        .agg(F.min("group").alias("group"))
        .selectExpr("group", "smaller < unsettled as by_size")
    )
    # Any missing edge has a smaller endpoint and an unsettled one; probe from the side with fewer rows.
    skip_probe = F.expr("if(by_size, not as_smaller, settled)")
    return (
        lookup_join(prefixes, groups, ["group"])
        .withColumn("settled", skip_probe)
        .select(*_MEMBER_COLUMNS, "group")
    )


def _extract_prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each member's prefix shingles; ``as_smaller`` flags those within the smaller-set bound."""
    non_pivot_shingles = F.arrow_udf(_difference, "array<bigint>")(
        "shingles", "pivot_shingles"
    )
    pivot_diffs = materialize(
        members.select(*_MEMBER_COLUMNS, non_pivot_shingles.alias("beyond"))
    )
    pivot_diffs = pivot_diffs.withColumn("left", F.col("n_shingles") - F.size("beyond"))
    postings = pivot_diffs.select(
        *_MEMBER_COLUMNS, "left", F.explode("beyond").alias("shingle")
    ).select(
        *_MEMBER_COLUMNS, "left", F.xxhash64("neighbourhood", "shingle").alias("group")
    )
    shared_shingles = postings.groupBy("group").count().filter("count > 1")
    suffix_window = Window.partitionBy("member").orderBy(
        F.desc("count"), F.desc("group")
    )
    suffix_size = F.col("left")
    set_size = F.col("n_shingles")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        lookup_join(postings, shared_shingles, ["group"])
        .select(
            *_MEMBER_COLUMNS,
            (suffix_size + F.row_number().over(suffix_window)).alias("left"),
            "group"
        )
        .union(
            pivot_diffs.select(*_MEMBER_COLUMNS, "left", F.xxhash64("neighbourhood"))
        )
        .filter(suffix_size * denominator >= set_size * numerator)
        .withColumn(
            "as_smaller",
            suffix_size * (denominator + numerator) >= set_size * 2 * numerator,
        )
    )


def _difference(left: pa.Array, right: pa.Array) -> pa.Array:
    left_sets = Ragged.from_binary(left, np.int64)
    right_sets = Ragged.from_binary(right, np.int64)
    diffs = [
        np.setdiff1d(left_sets[row], right_sets[row], True)
        for row in range(len(left_sets))
    ]
    return pa.array(diffs, pa.list_(pa.int64()))
