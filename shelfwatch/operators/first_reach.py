"""Find the first subsequent row whose level is at or above each target, without a self-join."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, MutableMapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.fold import scan_segments
from shelfwatch.operators.rules import Rule
from shelfwatch.operators.segments import SEGMENT_COL, Segments
from shelfwatch.sources.scratch import materialize

_NOT_FOUND = -1


class _MonotonicStack(Rule):
    """A backward scan that keeps only the later rows whose level exceeds every nearer row's."""

    initial = None

    def __init__(self, level_col: str, target_col: str, output_cols: Sequence[str]):
        self.reads = [level_col, target_col, *output_cols]
        self.result_type = (
            f"struct<{', '.join(f'{name}: bigint' for name in output_cols)}>"
        )

    def scan(self, states: MutableMapping, keys: Iterable, *columns: list) -> list:
        levels, targets, *output_values = columns
        results = []
        for key, level, target, payload in zip(
            keys, levels, targets, zip(*output_values)
        ):
            negated_levels, payloads = states[key] = states[key] or ([], [])
            num_matches = 0 if target is None else bisect_right(negated_levels, -target)
            results.append(payloads[num_matches - 1] if num_matches else None)
            if level is not None:
                while negated_levels and negated_levels[-1] >= -level:
                    negated_levels.pop()
                    payloads.pop()
                negated_levels.append(-level)
                payloads.append(payload)
        return results


def find_first_reach(
    df: DataFrame,
    segments: Segments,
    level_col: str,
    target_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Return rows with a target, each matched to its key's first later row with level >= target.

    The matched row's ``output_cols`` are added as the struct ``reached``, which is null if the
    target is never reached. All named columns must be integers.

    A target with no match in its own segment is routed to the first later segment whose maximum
    level reaches it, so no row is scanned more than twice.
    """

    def scan_backwards(labelled: DataFrame) -> DataFrame:
        rules = {"reached": _MonotonicStack(level_col, target_col, output_cols)}
        return scan_segments(labelled, segments, rules, openings={}, backwards=True)

    first_pass = scan_backwards(segments.label(df))
    if not segments.has_cuts:
        return first_pass.where(F.isnotnull(target_col)).drop(SEGMENT_COL)

    first_pass = materialize(first_pass)
    levels = first_pass.where(segments.in_chain & F.isnotnull(level_col)).drop(
        "reached", target_col
    )
    max_by_segment = dict(levels.groupBy(SEGMENT_COL).agg(F.max(level_col)).collect())
    targets = first_pass.where(F.isnotnull(target_col))
    needs_routing = segments.in_chain & F.isnull("reached")
    routed = targets.where(needs_routing).withColumn(
        SEGMENT_COL,
        _make_routing_udf(segments.chains, max_by_segment)(SEGMENT_COL, target_col),
    )
    is_unreachable = F.col(SEGMENT_COL) == _NOT_FOUND
    second_pass = scan_backwards(
        routed.where(~is_unreachable)
        .drop("reached")
        .unionByName(levels, allowMissingColumns=True)
    )
    return (
        targets.where(~needs_routing)
        .unionByName(routed.where(is_unreachable))
        .unionByName(second_pass.where(F.isnotnull(target_col)))
        .drop(SEGMENT_COL)
    )


def _make_routing_udf(
    chains: Sequence[range], max_by_segment: dict[int, int]
) -> Callable[[str, str], Column]:
    """Build a UDF that finds the key's first later segment to reach a target, or ``_NOT_FOUND``."""
    segment_ids = np.array(sorted(max_by_segment), dtype=np.int32)
    max_levels = np.array(
        [max_by_segment[segment_id] for segment_id in segment_ids.tolist()],
        dtype=np.int64,
    )
    chain_ends = np.array([chain[-1] for chain in chains])

    @F.pandas_udf("int")
    def route(segment: pd.Series, target: pd.Series) -> pd.Series:
        destination = np.empty(len(segment), dtype=np.int32)
        for source_id, row_indices in segment.groupby(segment).indices.items():
            chain_end = chain_ends[np.searchsorted(chain_ends, source_id)]
            candidates = slice(
                *np.searchsorted(segment_ids, [source_id, chain_end], side="right")
            )
            first_match = np.searchsorted(
                np.maximum.accumulate(max_levels[candidates]),
                target.values[row_indices],
            )
            destination[row_indices] = np.append(segment_ids[candidates], _NOT_FOUND)[
                first_match
            ]
        return pd.Series(destination)

    return route
