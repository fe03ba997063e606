"""Compute the opening state of each segment of a skewed key without a sequential scan.

All segments run speculatively in parallel from guessed states, and a result is accepted only once
the previous segment confirms its guess. Each pass confirms at least one more segment per key, so
the result is exact for any rule. A rule whose state converges regardless of earlier rows, or whose
speculative results hold for a range of opening states, needs about two passes for a key of any
size. Other rules need one pass per segment, reading only their packed inputs.
"""

import pickle
from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.rules import Rule, SpeculativeResult, as_list
from shelfwatch.operators.segments import SEGMENT_COL, Segments
from shelfwatch.sources.scratch import scratch_scope, temporary_path

StateKey = tuple[str, int]
"""A (rule name, segment ID) pair."""

OpeningStates = Mapping[StateKey, Any]

_PACKED_SCHEMA = f"{SEGMENT_COL} int, rule string, chunk long, inputs binary"


def compute_opening_states(
    segmented_df: DataFrame, segments: Segments, rules: Mapping[str, Rule]
) -> OpeningStates:
    """Return each rule's exact opening state for every segment after a key's first.

    There are at most ``MAX_SEGMENTS`` states per rule.
    """
    if not segments.has_cuts:
        return {}
    frontiers = [
        _Frontier(*named_rule, chain)
        for named_rule in rules.items()
        for chain in segments.chains
    ]
    results: dict[StateKey, SpeculativeResult] = {}
    with scratch_scope():
        packed = _pack_rule_inputs(segmented_df, segments, rules)
        while guesses := dict(guess for f in frontiers for guess in f.guesses(results)):
            results |= _attempt(packed, rules, guesses)
            for frontier in frontiers:
                frontier.advance(results)
    return {
        state_key: state
        for frontier in frontiers
        for state_key, state in frontier.proven.items()
    }


class _Frontier:
    """Tracks which opening states are confirmed for one rule across one key's segments."""

    def __init__(self, name: str, rule: Rule, chain: range):
        self.name = name
        self.rule = rule
        self.start = self.state = rule.starter()()
        self.unproven = chain[:-1]
        self.reach = 4 * len(chain)
        self.proven: dict[StateKey, Any] = {}

    def guesses(
        self, results: Mapping[StateKey, SpeculativeResult]
    ) -> Iterator[tuple[StateKey, Any]]:
        """Yield the state key and guessed opening state of each segment to run next."""
        state = self.state
        for segment in self.unproven[: self.reach]:
            state_key = self.name, segment
            if state_key not in results:
                yield state_key, self.start
                continue
            closing_state, is_exact = self.rule.predict(state, results[state_key])
            if not is_exact:
                yield state_key, state
            state = closing_state

    def advance(self, results: Mapping[StateKey, SpeculativeResult]) -> None:
        """Advance past the segments whose closing states are confirmed by ``results``.

        The first segment just ran from a confirmed state, so its result is always accepted.
        """
        num_confirmed = 0
        for segment in self.unproven:
            result = results[self.name, segment]
            closing_state, is_exact = result.closing, True
            if num_confirmed:
                closing_state, is_exact = self.rule.predict(self.state, result)
            if not is_exact:
                break
            self.proven[self.name, segment + 1] = self.state = closing_state
            num_confirmed += 1
        self.unproven = self.unproven[num_confirmed:]
        # Reduce the lookahead when speculation fails, to keep total work linear in the row count.
        self.reach = max(1, 2 * num_confirmed, self.reach // 2)


def _pack_rule_inputs(
    segmented_df: DataFrame, segments: Segments, rules: Mapping[str, Rule]
) -> DataFrame:
    """Sort the skewed keys once and write each rule's inputs in chunks, partitioned by segment."""

    def serialize_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in enumerate(batches):
            inputs = iter(batch.columns[1:])
            for name, rule in rules.items():
                payload = pickle.dumps(list(islice(inputs, len(rule.reads))))
                row = {
                    SEGMENT_COL: batch[0][:1],
                    "rule": [name],
                    "chunk": [chunk_id],
                    "inputs": [payload],
                }
                yield pa.record_batch(row)

    spark = segmented_df.sparkSession
    path = temporary_path(spark)
    input_exprs = (expr for rule in rules.values() for expr in rule.reads)
    (
        segmented_df.filter(segments.in_chain)
        .repartitionById(len(segments.starts), F.col(SEGMENT_COL))
        .sortWithinPartitions(*segments.order)
        .selectExpr(
            SEGMENT_COL,
            *(f"{expr} as input_{index}" for index, expr in enumerate(input_exprs)),
        )
        .mapInArrow(serialize_inputs, _PACKED_SCHEMA)
        .write.parquet(path, partitionBy=SEGMENT_COL)
    )
    return spark.read.schema(_PACKED_SCHEMA).parquet(path)


def _attempt(
    packed: DataFrame, rules: Mapping[str, Rule], guesses: OpeningStates
) -> dict[StateKey, SpeculativeResult]:
    """Run the given segments from their guessed states, in parallel in a single Spark job."""

    def run_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        for state_key, rows in groupby(packed_rows, itemgetter("rule", SEGMENT_COL)):
            if state_key in guesses:
                chunks = ([*map(as_list, pickle.loads(row["inputs"]))] for row in rows)
                result = rules[state_key[0]].attempt(guesses[state_key], chunks)
                yield pa.record_batch(
                    {"outcome": [cloudpickle.dumps((state_key, *result))]}
                )

    segment_ids = {segment for _, segment in guesses}
    outcomes_df = (
        packed.filter(f"{SEGMENT_COL} in ({', '.join(map(str, segment_ids))})")
        .repartitionById(len(segment_ids), F.col(SEGMENT_COL))
        .sortWithinPartitions(SEGMENT_COL, "rule", "chunk")
        .mapInArrow(run_segments, "outcome binary")
    )
    outcomes = (pickle.loads(row.outcome) for row in outcomes_df.collect())
    results = {state_key: SpeculativeResult(*fields) for state_key, *fields in outcomes}
    # The plan may have been built from a superset of the rows, so a segment can be empty.
    for name, segment in guesses.keys() - results.keys():
        results[name, segment] = rules[name].attempt(guesses[name, segment], [])
    return results
