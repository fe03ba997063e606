"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so one signature per
document cannot find it. As in Zhu et al., "LSH Ensemble" (VLDB 2016), sets are partitioned by size
and each partition converts the containment threshold to its own collision probability. Here the
items are partitioned, and documents are MinHashed in windows sized to a partition's smallest item.

Suppose a document contains a fraction ``c`` of an item's ``q`` shingles, in any order or position.
Under one permutation the item's minimum shingle is among them with probability ``c``, and is also
the minimum of its ``w``-shingle window with probability at least ``q / (q + w - 1)``. Neither
depends on the document's length. Every collision is then verified against the full sets.

Items are shingled and MinHashed on the executors. A small benchmark is then shipped to each task
as an index; a larger one stays distributed and is joined to the documents on its hashes.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    SLICE_SIZE,
    with_batch_columns,
    iter_key_runs,
    text_or_empty,
    unique_column_name,
)
from shelfwatch.llm.words import (
    HashIndex,
    Ragged,
    minhashes,
    mix64,
    counts_to_offsets,
    permutation_multipliers,
    tokenize_words,
    ranges,
    shingles,
    to_odd_uint32,
)
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize, materialize_with_metrics

# Approximate number of texts, and of items, that one task joins for a single hash key.
_TILE_SIZE = 256

# Size of the Bloom filter that drops non-matching window hashes before the join. A more saturated
# filter has more false positives, but never drops a hash that belongs to an item.
_BITS_PER_KEY, _MOST_BITS = 512, 1 << 27


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.99999,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``leaked_items`` (sorted ``(item_id, containment)`` matches) and a ``contaminated`` flag.

    Containment is the fraction of an item's distinct shingles found anywhere in the document,
    ignoring case and punctuation. Items below ``threshold`` are never reported, and an item exactly
    at it is found with probability ``recall``. Benchmarks up to ``block_bytes`` are shipped to the
    executors, so documents are scanned once without a shuffle. Larger benchmarks use a join, which
    takes three passes over the documents regardless of the item count.

    Null text is treated as empty. Items with fewer than ``shingle_words`` words are too short to
    indicate contamination and never match. Items are deduplicated, and those without an id are
    reported with a null id. All rows are preserved, including duplicates. Existing ``leaked_items``
    and ``contaminated`` columns are overwritten.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    items = items.select(F.col(item_id_col), text_or_empty(item_text_col)).toDF(
        "item_id", "text"
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    item_sets = with_batch_columns(
        items,
        F.col("text"),
        "shingles binary, size_class int",
        partial(_build_item_sets, shingle_words),
    )
    item_sets = item_sets.filter("size_class > 0").drop("text")
    if total_bytes > block_bytes:
        item_sets = materialize(
            item_sets.withColumn("item", F.monotonically_increasing_id())
        )
    min_sizes = (
        item_sets.groupBy("size_class").agg(F.min(F.octet_length("shingles"))).collect()
    )
    partitions = [
        _SizePartition(size_class, min_bytes // 8, threshold, recall)
        for size_class, min_bytes in min_sizes
    ]
    signed = with_batch_columns(
        item_sets,
        F.col("shingles"),
        "keys array<bigint>",
        partial(_compute_item_keys, partitions),
    )

    text = text_or_empty(text_col)
    if total_bytes > block_bytes and partitions:
        result = _search_by_join(
            docs, text, item_sets, signed, partitions, shingle_words, threshold
        )
    else:
        index = ItemIndex(signed.toArrow(), partitions, shingle_words, threshold)
        result_type = f"array<struct<item_id: {dict(items.dtypes)['item_id']}, containment: double>>"
        result = with_batch_columns(
            docs, text, f"leaked_items {result_type}", index.search
        )
    leaked = F.sort_array(F.array_distinct("leaked_items"))
    return result.withColumns(
        {"leaked_items": leaked, "contaminated": F.size(leaked) > 0}
    )


@dataclass(frozen=True)
class _SizePartition:
    """Items within a factor of two in size, with enough MinHashes to meet the target recall.

    Each key packs the size class, permutation index and MinHash value into one integer.
    """

    size_class: int
    window: int
    threshold: float
    recall: float

    @property
    def hashes(self) -> int:
        collision_prob = self.threshold * self.window / (2 * self.window - 1)
        return (
            ceil(log(1 - self.recall) / log(1 - collision_prob))
            if collision_prob < 1
            else 1
        )

    def item_keys(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sets in this size class and a row of keys for each."""
        rows = np.flatnonzero(_size_classes(sets) == self.size_class)
        return rows, self._keys(minhashes(_take_rows(sets, rows), self.hashes))

    def window_keys(self, docs: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and a row of keys for each window."""
        width = self.window
        min_shingles = max(1, int(self.threshold * self.window))
        window_counts = np.where(
            docs.counts >= min_shingles, -(-docs.counts // width), 0
        )
        doc_idx = np.repeat(np.arange(len(docs)), window_counts)
        positions = (
            ranges(docs.offsets[:-1], window_counts, width) + np.arange(width)[:, None]
        )
        windows = to_odd_uint32(docs.values)[
            np.minimum(positions, docs.offsets[doc_idx + 1] - 1)
        ]
        min_values = [
            (windows * multiplier).min(axis=0)
            for multiplier in permutation_multipliers(self.hashes)
        ]
        return doc_idx, self._keys(np.stack(min_values, axis=1))

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            np.arange(self.hashes, dtype=np.int64) << 38 | self.size_class << 32
        ) | signatures


class ItemIndex:
    """An in-memory MinHash index of a benchmark small enough to ship to the executors."""

    def __init__(
        self,
        signed: pa.Table,
        partitions: list[_SizePartition],
        shingle_words: int,
        threshold: float,
    ):
        self._ids = signed["item_id"].to_pylist()
        self._partitions = partitions
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._sets = Ragged.from_binary(signed["shingles"].combine_chunks(), np.uint64)
        keys = signed["keys"].combine_chunks()
        self._index = HashIndex(keys.flatten().to_numpy())
        self._item_of_key = keys.value_parent_indices().to_numpy()

    def search(self, texts: pa.Array) -> dict:
        """Return the id and containment of the items found in each text."""
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        if not self._partitions:
            return {"leaked_items": matches}
        doc_shingles = _shingle_texts(texts, self._shingle_words)
        collisions = [
            self._collisions(partition, doc_shingles) for partition in self._partitions
        ]
        doc_idx, item_idx = np.divmod(
            np.unique(np.concatenate(collisions)), len(self._sets)
        )
        for start, stop in iter_key_runs(doc_idx):
            candidates = item_idx[start:stop]
            ratios = _containment_ratios(
                _take_rows(self._sets, candidates), doc_shingles[doc_idx[start]]
            )
            matches[doc_idx[start]] = [
                (self._ids[candidate], containment)
                for candidate, containment in zip(candidates, ratios.tolist())
                if containment >= self._threshold
            ]
        return {"leaked_items": matches}

    def _collisions(self, partition: _SizePartition, docs: Ragged) -> np.ndarray:
        """Return each window-item MinHash collision as ``doc_idx * num_items + item_idx``."""
        doc_idx, keys = partition.window_keys(docs)
        query_pos, index_pos = self._index.matches(keys.ravel())
        return (
            doc_idx[query_pos // partition.hashes] * len(self._sets)
            + self._item_of_key[index_pos]
        )


def _search_by_join(
    docs: DataFrame,
    text: Column,
    item_sets: DataFrame,
    signed: DataFrame,
    partitions: list[_SizePartition],
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Join windows to items by key, verify the pairs, and join the matches back by text digest."""
    item_keys, metrics = materialize_with_metrics(
        signed.select("item", F.explode("keys").alias("key")), count="count(*)"
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_keys, metrics["count"])
    )

    def compute_keys(texts: pa.Array) -> dict:
        return _compute_window_keys(
            partitions, bloom_filter.value, _shingle_texts(texts, shingle_words)
        )

    text_digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(text_digest.alias("digest"), text.alias("text"))
    text_keys = with_batch_columns(
        texts, F.col("text"), "keys array<bigint>", compute_keys
    )
    text_keys = materialize(text_keys.select("digest", F.explode("keys").alias("key")))
    pairs = _find_candidate_pairs(text_keys, item_keys).join(item_sets, "item")

    digest_col = unique_column_name(docs, "digest")
    matches_col = unique_column_name(docs, "listed")
    matches_by_digest = (
        _compute_containment(pairs, texts, shingle_words)
        .filter(F.col("containment") >= threshold)
        .groupBy(F.col("digest").alias(digest_col))
        .agg(F.collect_set(F.struct("item_id", "containment")).alias(matches_col))
    )
    return (
        lookup_join(
            docs.withColumn(digest_col, text_digest),
            matches_by_digest,
            [digest_col],
            "left",
        )
        .withColumn("leaked_items", F.coalesce(matches_col, F.array()))
        .drop(digest_col, matches_col)
    )


def _find_candidate_pairs(text_keys: DataFrame, item_keys: DataFrame) -> DataFrame:
    """Return distinct ``(digest, item)`` pairs sharing a key. Hot keys are salted on both sides."""

    def count_buckets(keys: DataFrame, id_col: str) -> DataFrame:
        return keys.groupBy("key").agg(
            F.ceil(F.count("*") / _TILE_SIZE).alias(f"{id_col}_parts")
        )

    bucket_counts = materialize(
        count_buckets(text_keys, "digest").join(count_buckets(item_keys, "item"), "key")
    )

    def salt_keys(keys: DataFrame, id_col: str, other_col: str) -> DataFrame:
        return keys.join(bucket_counts, "key").select(
            "key",
            id_col,
            F.pmod(F.xxhash64(id_col), F.col(f"{id_col}_parts")).alias(
                f"{id_col}_part"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_col}_parts") - 1)).alias(
                f"{other_col}_part"
            ),
        )

    join_keys = ["key", "digest_part", "item_part"]
    pairs = salt_keys(text_keys, "digest", "item").join(
        salt_keys(item_keys, "item", "digest"), join_keys
    )
    return materialize(pairs.select("digest", "item").distinct())


def _compute_containment(
    pairs: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``digest``, ``item_id`` and exact ``containment`` of every candidate pair.

    Each text's candidates are grouped into bundles of about ``SLICE_SIZE`` bytes, which avoids
    replicating the text per candidate or collecting all of its candidates into one row.
    """
    cumulative_bytes = F.sum(F.octet_length("shingles")).over(
        Window.partitionBy("digest").orderBy("item")
    )
    bundles = (
        pairs.withColumn("bundle", F.floor(cumulative_bytes / SLICE_SIZE))
        .groupBy("digest", "bundle")
        .agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
        .join(texts.dropDuplicates(["digest"]), "digest")
    )
    text_and_sets = F.concat(F.array(F.col("text").cast("binary")), "items.shingles")
    scored = with_batch_columns(
        bundles,
        text_and_sets,
        "containment array<double>",
        partial(_score_bundles, shingle_words),
    )
    return scored.withColumn("item_id", F.col("items.item_id")).select(
        "digest", F.inline(F.arrays_zip("item_id", "containment"))
    )


def _build_bloom_filter(keys: DataFrame, num_keys: int) -> np.ndarray:
    """Build a Bloom filter over the keys, stored as an array of 64-bit words."""
    num_words = min(_BITS_PER_KEY * num_keys, _MOST_BITS) // 64

    def compute_positions(batch: pa.Array) -> dict:
        word_idx, masks = _bloom_positions(batch.flatten().to_numpy(), num_words)
        return {"word": word_idx, "bits": masks}

    positions = with_batch_columns(
        keys, F.array("key"), "word bigint, bits bigint", compute_positions
    )
    word_masks = positions.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_positions(keys: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bit mask for each key."""
    hashes = mix64(keys.view(np.uint64)).view(np.int64)
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (hashes >> 32 & 0xFFFFFFFF) * num_words >> 32, masks


def _build_item_sets(shingle_words: int, texts: pa.Array) -> dict:
    sets = _shingle_texts(texts, shingle_words).as_sets()
    return {"shingles": sets.to_binary(), "size_class": _size_classes(sets)}


def _compute_item_keys(partitions: list[_SizePartition], packed: pa.Array) -> dict:
    sets = Ragged.from_binary(packed, np.uint64)
    keys_by_row = {
        row: keys
        for partition in partitions
        for row, keys in zip(*partition.item_keys(sets))
    }
    return {"keys": [keys_by_row[row] for row in range(len(sets))]}


def _compute_window_keys(
    partitions: list[_SizePartition], bloom_filter: np.ndarray, docs: Ragged
) -> dict:
    """Return each document's distinct window keys that pass the Bloom filter."""
    candidates = []
    for partition in partitions:
        doc_idx, keys = partition.window_keys(docs)
        word_idx, masks = _bloom_positions(keys.ravel(), len(bloom_filter))
        hits = np.flatnonzero(bloom_filter[word_idx] & masks == masks)
        candidates.append((doc_idx[hits // partition.hashes], keys.ravel()[hits]))
    doc_idx, keys = map(np.concatenate, zip(*candidates))
    offsets = counts_to_offsets(np.bincount(doc_idx, minlength=len(docs)))
    distinct_keys = Ragged(keys[np.argsort(doc_idx)], offsets).as_sets()
    return {
        "keys": pa.LargeListArray.from_arrays(
            distinct_keys.offsets, distinct_keys.values
        )
    }


def _score_bundles(shingle_words: int, bundles: pa.Array) -> dict:
    """For each ``[text, *shingle_sets]`` bundle, compute every set's containment in the text."""
    doc_shingles = _shingle_texts(
        pc.list_element(bundles, 0).cast(pa.string()), shingle_words
    )
    item_sets = (Ragged.from_binary(bundle.values[1:], np.uint64) for bundle in bundles)
    return {
        "containment": [
            _containment_ratios(sets, doc_shingles[i])
            for i, sets in enumerate(item_sets)
        ]
    }


def _containment_ratios(item_sets: Ragged, doc_shingles: np.ndarray) -> np.ndarray:
    return (
        Ragged(np.isin(item_sets.values, doc_shingles), item_sets.offsets).sums()
        / item_sets.counts
    )


def _shingle_texts(texts: pa.Array, shingle_words: int) -> Ragged:
    return shingles(tokenize_words(texts).hashes(), shingle_words)


def _size_classes(sets: Ragged) -> np.ndarray:
    return np.frexp(sets.counts)[1]


def _take_rows(sets: Ragged, rows: np.ndarray) -> Ragged:
    counts = sets.offsets[rows + 1] - sets.offsets[rows]
    return Ragged(
        sets.values[ranges(sets.offsets[rows], counts)], counts_to_offsets(counts)
    )
