"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first, so exact copies need no comparisons. ``chosen_path``
then generates candidates among the distinct sets, ``confirmation`` verifies them on the full sets,
and the verified edges are grouped into connected components. Only candidates are shingled twice.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.chosen_path import (
    SIGNATURE_SCHEMA,
    Forest,
    find_candidate_edges,
    compute_signatures,
    compute_token_bits,
)
from shelfwatch.llm.confirmation import find_verified_edges
from shelfwatch.llm.frames import (
    with_batch_columns,
    materialize_id_table,
    text_or_empty,
)
from shelfwatch.llm.words import NOT_SPACE, Ragged, TextBatch, mix64, shingles
from shelfwatch.operators.components import compute_root_edges
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.99999,
    leaf_size: int = 500,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words yields one shingle. Two documents match if the Jaccard similarity of their shingle sets
    is at least ``threshold``. There are no false positives, and a pair exactly at the threshold is
    found with probability ``recall``. ``component_id`` is the lowest id in the connected component,
    and that document is kept.

    Null or blank text never matches. Rows with a null id never match either; they are kept and
    have no component. Rows sharing an id count as one document that can match on any of its texts,
    and each gets an output row. Other columns are ignored.
    """
    forest = Forest.for_recall(threshold, recall, leaf_size)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")
    )
    schema = f"n_shingles bigint, fingerprint binary, {SIGNATURE_SCHEMA}"
    signatures = with_batch_columns(
        texts,
        text_or_empty("text"),
        schema,
        partial(_compute_signature_batch, shingle_words),
    )
    valid_fingerprint = F.expr(
        "if(doc is not null and n_shingles > 0, fingerprint, null)"
    )
    signatures = materialize(
        signatures.drop("text").withColumn("fingerprint", valid_fingerprint)
    )
    signature_aggs = (
        F.first(name).alias(name) for name in ("tokens", "token_bytes", "token_bits")
    )
    distinct_signatures = materialize(
        signatures.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(F.min("doc").alias("doc"), *signature_aggs)
    )

    root_edges = compute_root_edges(
        find_candidate_edges(distinct_signatures, forest), "doc", "other"
    )
    root_self_loops = root_edges.selectExpr("low as high", "low").distinct()
    shingle_sets = with_batch_columns(
        texts.join(
            materialize_id_table(
                root_edges.union(root_self_loops).toDF("doc", "neighbourhood")
            ),
            "doc",
        ),
        text_or_empty("text"),
        "n_shingles bigint, shingles binary, token_bits bigint",
        partial(_pack_shingle_sets, shingle_words),
    )
    shingle_sets = materialize(shingle_sets.drop("text").filter("n_shingles > 0"))
    verified_edges = find_verified_edges(
        shingle_sets, Fraction(threshold).limit_denominator(10_000)
    )

    components = compute_root_edges(verified_edges, "doc", "other").toDF(
        "doc", "component"
    )
    component_by_fingerprint = distinct_signatures.join(
        components, "doc", "left"
    ).selectExpr("fingerprint", "coalesce(component, doc) as component")
    component_id = F.coalesce("component", "doc")
    return lookup_join(
        signatures, component_by_fingerprint, ["fingerprint"], "left"
    ).select(
        F.col("doc").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all their columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. All rows with a null id
    are preserved.
    """
    groups = group_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    affected_ids = materialize_id_table(
        groups.toDF("doc", "n_shingles", "component_id", "kept")
        .filter("doc is not null")
        .groupBy("doc")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("not kept or rows > 1")
    )
    unaffected_docs = docs.join(
        affected_ids, docs[id_col] == affected_ids["doc"], "anti"
    )
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    deduplicated_docs = (
        docs.join(repeated_ids, docs[id_col] == repeated_ids["doc"], "semi")
        .select(F.col(id_col), text_or_empty(text_col), F.struct("*"))
        .toDF("doc", "text", "row")
        .groupBy("doc")
        .agg(F.min_by("row", "text").alias("row"))
    )
    return unaffected_docs.union(deduplicated_docs.select("row.*"))


def _shingle_sets(width: int, texts: pa.Array) -> Ragged:
    word_hashes = TextBatch(pc.ascii_lower(texts)).split(NOT_SPACE).hashes()
    return shingles(word_hashes, width, whole_if_shorter=True).as_sets()


def _compute_signature_batch(width: int, texts: pa.Array) -> dict:
    sets = _shingle_sets(width, texts)
    hash_sums = sets.sums(np.uint64), Ragged(mix64(sets.values), sets.offsets).sums(
        np.uint64
    )
    fingerprint = Ragged.from_matrix(np.column_stack(hash_sums)).to_binary()
    return {
        "n_shingles": sets.counts,
        "fingerprint": fingerprint,
        **compute_signatures(sets),
    }


def _pack_shingle_sets(width: int, texts: pa.Array) -> dict:
    sets = _shingle_sets(width, texts)
    return {
        "n_shingles": sets.counts,
        "shingles": sets.to_binary(),
        "token_bits": compute_token_bits(sets),
    }
