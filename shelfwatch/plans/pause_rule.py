"""Per-item alert throttling: suppress alerts during a cooldown after each emitted alert."""

from collections.abc import Iterable, MutableMapping, Sequence
from typing import NamedTuple

import numpy as np

from shelfwatch.functions.times import MICROS
from shelfwatch.operators.rules import Rule, SpeculativeResult

_MAX_PRECOMPUTED_STARTS = 2_048


class _SegmentOutcomes(NamedTuple):
    """Precomputed end states of a segment, one per candidate first emitted alert in ``times``.

    ``skipped`` is the maximum timestamp before the first candidate. ``highest`` is the maximum
    timestamp in the segment and ``rows`` is its row count.
    """

    rows: int
    highest: int
    skipped: int | None
    times: np.ndarray
    last_notified: np.ndarray
    muted_since: np.ndarray


class ThrottleRule(Rule):
    """Emit an alert unless it falls within the cooldown after the last emitted alert.

    The state holds the last emitted alert's timestamp, the number of alerts muted since and, for an
    emitted alert, the number muted before it.

    If an item alerts continuously, a segment's result always depends on its start state. That
    result is fully determined by the first alert the segment emits, so one speculative pass
    precomputes the end state for each likely first alert.
    """

    reads = ("unix_micros(logged_at)",)
    result_type = "struct<notified_micros: bigint, muted: bigint, muted_before: bigint>"
    initial = (None, 0, None)

    def __init__(self, cooldown_seconds: int):
        if cooldown_seconds <= 0:
            raise ValueError("the pause must be positive")
        self.pause = cooldown_seconds * MICROS

    def scan(
        self, states: MutableMapping, keys: Iterable, timestamps: list[int]
    ) -> list[tuple]:
        results = []
        for key, timestamp in zip(keys, timestamps):
            last_notified, muted_count, _ = states[key]
            if last_notified is None or timestamp - last_notified >= self.pause:
                states[key] = timestamp, 0, muted_count
            else:
                states[key] = last_notified, muted_count + 1, None
            results.append(states[key])
        return results

    def attempt(
        self, start_state: tuple, batches: Iterable[Sequence[list]]
    ) -> SpeculativeResult:
        """Precompute end states. Only alerts that raise the running max timestamp can be emitted."""
        timestamps = np.array(
            [timestamp for (column,) in batches for timestamp in column], np.int64
        )
        if not len(timestamps):
            return SpeculativeResult(start_state, start_state)
        candidate_times, row_indices = np.unique(
            np.maximum.accumulate(timestamps), return_index=True
        )
        next_indices = np.searchsorted(candidate_times, candidate_times + self.pause)
        last_indices = np.where(
            next_indices < len(candidate_times),
            next_indices,
            np.arange(len(candidate_times)),
        )
        while not np.array_equal(
            advanced_indices := last_indices[last_indices], last_indices
        ):
            last_indices = advanced_indices

        estimated_index = (
            0
            if start_state[0] is None
            else np.searchsorted(candidate_times, start_state[0] + self.pause)
        )
        first_index = max(0, estimated_index - _MAX_PRECOMPUTED_STARTS // 2)
        candidate_slice = slice(first_index, first_index + _MAX_PRECOMPUTED_STARTS)
        outcomes = _SegmentOutcomes(
            rows=len(timestamps),
            highest=int(candidate_times[-1]),
            skipped=int(candidate_times[first_index - 1]) if first_index else None,
            times=candidate_times[candidate_slice],
            last_notified=candidate_times[last_indices[candidate_slice]],
            muted_since=len(timestamps)
            - 1
            - row_indices[last_indices[candidate_slice]],
        )
        end_state, _ = self.predict(
            start_state, SpeculativeResult(start_state, None, outcomes)
        )
        return SpeculativeResult(start_state, end_state, outcomes)

    def predict(
        self, start_state: tuple, speculative_result: SpeculativeResult
    ) -> tuple[tuple, bool]:
        outcomes: _SegmentOutcomes | None = speculative_result.detail
        if outcomes is None:
            return start_state, True
        last_notified, muted_count, _ = start_state
        cooldown_end = (
            np.iinfo(np.int64).min
            if last_notified is None
            else last_notified + self.pause
        )
        if cooldown_end > outcomes.highest:
            return (last_notified, muted_count + outcomes.rows, None), True
        if cooldown_end > outcomes.times[-1] or (
            outcomes.skipped is not None and cooldown_end <= outcomes.skipped
        ):
            return speculative_result.closing, False
        first_index = np.searchsorted(outcomes.times, cooldown_end)
        return (
            int(outcomes.last_notified[first_index]),
            int(outcomes.muted_since[first_index]),
            None,
        ), True
