"""Order-dependent rules, defined by an initial state and a step function with no merge function."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, MutableMapping, Sequence
from copy import deepcopy
from dataclasses import dataclass
from itertools import repeat
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle


class SpeculativeResult(NamedTuple):
    """The result of running a rule over one segment from a guessed opening state."""

    opening: Any
    closing: Any
    detail: Any = None


class Rule(ABC):
    """A stateful rule that ``fold`` applies to each key's rows in order.

    ``reads`` lists the input SQL expressions, ``result_type`` is the type of the output column,
    and ``initial`` is a key's state before its first row, or a factory for that state. Rules must
    be deterministic. Subclasses only need to implement ``scan``; they can override ``attempt`` and
    ``predict`` with rule-specific logic to process a skewed key in fewer passes.
    """

    reads: Sequence[str]
    result_type: str
    initial: Any

    def starter(self) -> Callable[[], Any]:
        """Return a factory that gives each key an independent initial state."""
        return (
            self.initial if callable(self.initial) else make_copy_factory(self.initial)
        )

    @abstractmethod
    def scan(self, states: MutableMapping, keys: Iterable, *columns: list) -> list:
        """Return one result per row of an ordered batch, updating the per-key ``states``."""

    def attempt(
        self, opening_state: Any, chunks: Iterable[Sequence[list]]
    ) -> SpeculativeResult:
        """Scan a full segment of one key from ``opening_state``, discarding per-row results."""
        states = {None: deepcopy(opening_state)}
        for columns in chunks:
            self.scan(states, repeat(None), *columns)
        return SpeculativeResult(opening_state, states[None])

    def predict(
        self, opening_state: Any, result: SpeculativeResult
    ) -> tuple[Any, bool]:
        """Return the predicted closing state for ``opening_state`` and whether it is exact.

        States are compared in pickled form, which also works for NaN and arbitrary objects.
        """
        return result.closing, cloudpickle.dumps(result.opening) == cloudpickle.dumps(
            opening_state
        )


@dataclass
class StepRule(Rule):
    """A user-defined rule where ``step(state, *values)`` returns the state after one row.

    ``step`` may mutate the state: each key has its own initial value, and each row gets a copy.
    The state is the row's output by default, so use a tuple or dict to produce a struct, or pass
    a ``result`` function to derive the output from it. Store only what decisions depend on and
    compute counts in Spark afterwards: a state that converges regardless of earlier rows allows
    the segments of a skewed key to run in parallel.
    """

    reads: Sequence[str]
    result_type: str
    initial: Any
    step: Callable[..., Any]
    result: Callable[[Any], Any] | None = None

    def scan(self, states: MutableMapping, keys: Iterable, *columns: list) -> list:
        step_fn = self.step
        result_fn = self.result
        results = []
        for key, values in zip(keys, zip(*columns)):
            states[key] = state = step_fn(states[key], *values)
            results.append(_copy_if_mutable(result_fn(state) if result_fn else state))
        return results


def make_copy_factory(value: Any) -> Callable[[], Any]:
    """Return a factory for ``value`` that deep-copies it on each call if it is mutable."""
    if deepcopy(value) is value:
        return repeat(value).__next__
    return lambda: deepcopy(value)


def _copy_if_mutable(value: Any) -> Any:
    """Deep-copy unhashable values (lists, dicts, sets) so later steps cannot mutate a result."""
    try:
        hash(value)
    except TypeError:
        return deepcopy(value)
    return value


class RunningMaxRule(Rule):
    """Running maximum of a ``bigint``, for use alongside another rule in the same pass.

    Nulls are ignored, and the result is ``initial`` until the first non-null value.
    """

    result_type = "bigint"
    initial = -(2**63)

    def __init__(self, value: str):
        self.reads = [f"coalesce({value}, {self.initial})"]

    def scan(
        self, states: MutableMapping, keys: Iterable, values: list[int]
    ) -> list[int]:
        results = []
        for key, value in zip(keys, values):
            if value > (running_max := states[key]):
                states[key] = running_max = value
            results.append(running_max)
        return results

    def predict(
        self, opening_state: int, result: SpeculativeResult
    ) -> tuple[int, bool]:
        return max(opening_state, result.closing), True


def as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list losslessly, with structs as tuples.

    For nulls, integers and booleans this is many times faster than ``to_pylist``.
    """
    if values.null_count:
        non_null = iter(as_list(values.drop_null()))
        return [
            next(non_null) if is_valid else None
            for is_valid in as_list(values.is_valid())
        ]
    if pa.types.is_struct(values.type):
        return list(zip(*map(as_list, values.flatten())))
    if pa.types.is_integer(values.type) or pa.types.is_boolean(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()
