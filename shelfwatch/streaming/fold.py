"""Apply a user-defined, order-dependent rule to a stream.

Each micro-batch uses the same ``fold`` operator as a static table, so a hot key is still split
across tasks. Spark's per-key stateful operators would send all of its rows to a single task.
"""

from collections.abc import Iterable, MutableMapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.fold import fold
from shelfwatch.operators.rules import Rule, SpeculativeResult
from shelfwatch.operators.segments import pack_columns, plan_segments
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.scratch import materialize
from shelfwatch.streaming.job import Consumer, StreamJob


class StatefulFold:
    """A fold that persists per-key state across batches. State never expires.

    Rows must arrive in ``order_by`` order across batches, and those columns must not be null.
    Only the result of each key's last row is saved, so a rule's result must be its entire state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        rule: Rule,
    ):
        self.keys = keys
        self.order = order_by
        self.rule = _ResumableRule(rule)
        self.states = KeyedTable(spark, path, keys)

    def extend(self, batch: DataFrame, batch_id: int, consumer: Consumer) -> None:
        """Add the ``state`` after each row, save each key's final state and call ``consumer``."""
        input_df = batch.selectExpr(
            "*", "false as _resumes", f"cast(null as {self.rule.result_type}) as _saved"
        )
        if (saved_states := self.states.read(before=batch_id, only=batch)) is not None:
            state_rows = saved_states.selectExpr(
                *self.keys, "true as _resumes", "state as _saved"
            )
            input_df = input_df.unionByName(state_rows, allowMissingColumns=True)
        results = fold(
            input_df, plan_segments(batch, self.keys, self.order), state=self.rule
        )
        folded = materialize(
            results.filter("not _resumes").select(*batch.columns, "state")
        )
        last_state = F.max_by("state", pack_columns(self.order)).alias("state")
        run_concurrently(
            batch.sparkSession,
            lambda: self.states.merge(
                folded.groupBy(*self.keys).agg(last_state), batch_id
            ),
            lambda: consumer(folded),
        )


class FoldJob(StreamJob):
    """Appends every row of a stream to ``folded``, with the ``state`` computed by a rule."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        rule: Rule,
    ):
        super().__init__(spark, output, progress)
        self.fold = StatefulFold(spark, f"{progress}/states", keys, order_by, rule)
        self.folded = self.output_log("folded")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.fold.extend(batch, batch_id, lambda df: self.folded.append(df, batch_id))


class _ResumableRule(Rule):
    """Restores saved state from rows with null order columns, which sort first in their task."""

    def __init__(self, rule: Rule):
        if getattr(rule, "result", None):
            raise ValueError(
                "on a stream, a rule's result must be its state, which is saved"
            )
        self.rule = rule
        self.reads = ["_resumes", "_saved", *rule.reads]
        self.result_type = rule.result_type
        self.initial = rule.initial
        self._start_type = type(rule.starter()())
        self._fields = getattr(DataType.fromDDL(rule.result_type), "names", None)

    def scan(self, states: MutableMapping, keys: Iterable, *columns: list) -> list:
        is_state_row, saved_states, *values = columns
        keys = iter(keys)
        num_state_rows = sum(is_state_row)
        for state, key in zip(saved_states[:num_state_rows], keys):
            states[key] = self._restored(state)
        return [None] * num_state_rows + self.rule.scan(
            states, keys, *(v[num_state_rows:] for v in values)
        )

    def attempt(
        self, initial_state: Any, chunks: Iterable[Sequence[list]]
    ) -> SpeculativeResult:
        chunks, head = iter(chunks), []
        if first_chunk := next(chunks, None):
            (is_state_row, *_), saved_states, *values = first_chunk
            initial_state = (
                self._restored(saved_states[0]) if is_state_row else initial_state
            )
            head = [[column[is_state_row:] for column in values]]
        return self.rule.attempt(
            initial_state, chain(head, (columns[2:] for columns in chunks))
        )

    def predict(
        self, initial_state: Any, speculative_result: SpeculativeResult
    ) -> tuple[Any, bool]:
        return self.rule.predict(initial_state, speculative_result)

    def _restored(self, saved_state: Any) -> Any:
        """Convert saved state back to the Python type of the rule's initial state.

        Structs are deserialized as tuples, and maps as key-value pairs.
        """
        if saved_state is None or self._start_type not in (dict, list, set):
            return saved_state
        use_field_names = self._start_type is dict and self._fields
        return self._start_type(
            zip(self._fields, saved_state) if use_field_names else saved_state
        )
