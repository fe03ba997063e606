"""Set-similarity join that finds overlapping sets without a self-join on individual elements.

If two sets share ``t`` elements and the elements are hashed into fewer than ``t`` buckets, two
shared elements must fall in the same bucket. These same-bucket element pairs are the signatures
used as join keys (the pigeonhole scheme of Arasu et al., "Efficient Exact Set-Similarity Joins",
VLDB 2006). There are no false negatives, and an element common to all sets produces no candidates
on its own.

The shared elements must also span two parts, such as dates. A frequent element pair within one
part, for example after a demand spike, would make all sets containing it false-positive
candidates. Such a pair is therefore combined with a third element from another part to form a
signature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize

_MAX_RARE_FREQUENCY = 8


def find_shared_elements(members_df: DataFrame) -> DataFrame:
    """Return the shared elements of each pair of sets that may overlap enough across two parts.

    ``members_df`` is a materialized table with one row per ``set_id`` and ``element``, plus the
    element's ``part`` and the set's ``set_size`` and ``min_overlap`` (at least 2). When
    ``min_overlap`` is a fixed fraction of the set size, the number of element pairs is linear in
    the input. The result has one row per candidate pair (``left_id`` < ``right_id``) and shared
    ``element``, with the pair's ``min_overlap``. Callers count the rows and apply their own filter.
    """
    candidates_df = _find_candidate_pairs(members_df)
    smaller_df = members_df.selectExpr("set_id as smaller_id", "element")
    larger_df = members_df.selectExpr("set_id as larger_id", "element")
    return (
        candidates_df.join(smaller_df, "smaller_id")
        .join(larger_df, ["larger_id", "element"], "left_semi")
        .selectExpr(
            "least(smaller_id, larger_id) as left_id",
            "greatest(smaller_id, larger_id) as right_id",
            "min_overlap",
            "element",
        )
    )


def _overlap_level(overlap_col: str) -> Column:
    """Return the exponent of the largest power of two strictly less than the overlap."""
    return F.length(F.bin(F.col(overlap_col) - 1)) - 1


def _hash_element_pairs(members_df: DataFrame) -> DataFrame:
    """Hash each set's same-bucket element pairs together with their level.

    ``part`` is null unless both elements are in the same part. An overlap of two must itself span
    two parts, so same-part pairs are skipped at level 0.
    """
    levels = F.sequence(_overlap_level("min_overlap"), _overlap_level("set_size"))
    bucket_window = Window.partitionBy("set_id", "level", "bucket").orderBy("element")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        members_df.filter("set_size >= min_overlap")
        .withColumn("level", F.explode(levels))
        .withColumn("bucket", F.expr("pmod(xxhash64(element), shiftleft(1L, level))"))
        .withColumn(
            "earlier",
            F.collect_list(F.struct("element", "part")).over(preceding_window),
        )
        .withColumn("partner", F.explode("earlier"))
        .filter("level > 0 or part != partner.part")
        .selectExpr(
            "set_id",
            "min_overlap",
            "level",
            "xxhash64(level, element, partner.element) as signature",
            "if(part = partner.part, part, null) as part",
        )
    )


def _signatures(members_df: DataFrame) -> DataFrame:
    pairs_df = materialize(_hash_element_pairs(members_df))
    counts_df = pairs_df.filter("part is not null").groupBy("signature").count()
    pairs_df = lookup_join(
        pairs_df,
        counts_df.filter(F.col("count") > _MAX_RARE_FREQUENCY),
        ["signature"],
        "left",
    )
    third_elements_df = members_df.selectExpr(
        "set_id", "element as third", "part as third_part"
    )
    triples_df = (
        pairs_df.filter("count is not null")
        .join(third_elements_df, "set_id")
        .filter("third_part != part")
        .selectExpr(
            "set_id", "min_overlap", "level", "xxhash64(signature, third) as signature"
        )
    )
    return materialize(
        pairs_df.filter("count is null").select(*triples_df.columns).union(triples_df)
    )


def _find_candidate_pairs(members_df: DataFrame) -> DataFrame:
    """Return pairs of sets that share a signature at the level of their larger ``min_overlap``."""
    signatures_df = _signatures(members_df)
    larger_df = signatures_df.filter(
        F.col("level") == _overlap_level("min_overlap")
    ).withColumnRenamed("set_id", "larger_id")
    smaller_df = signatures_df.withColumnsRenamed(
        {"set_id": "smaller_id", "min_overlap": "its_overlap"}
    )
    return (
        larger_df.join(smaller_df, "signature")
        .filter(
            "its_overlap < min_overlap or its_overlap = min_overlap and smaller_id < larger_id"
        )
        .select("smaller_id", "larger_id", "min_overlap")
        .distinct()
    )
