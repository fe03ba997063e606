"""Ordered fold per key, for stateful rules whose results depend on earlier rows.

Spark shuffles the rows once and sorts each partition by the order columns only, which uses radix
sort for a single numeric column. The rules then stream over the interleaved keys in Arrow batches.
They receive only their input columns and keep one state per key in the task, so memory does not
grow with the number of rows per key. A skewed key is processed as parallel segments, each starting
from its exact opening state.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.operators.openings import OpeningStates, compute_opening_states
from shelfwatch.operators.rules import Rule, as_list, make_copy_factory
from shelfwatch.operators.segments import SEGMENT_COL, Segments, pack_columns


def fold(rows: DataFrame, segments: Segments, **rules: Rule) -> DataFrame:
    """Add one column per rule, grouped by ``segments.keys`` and ordered by ``segments.order``.

    If a key is split, ``rows`` is read a second time to compute its segments' opening states.
    """
    segmented_df = segments.label(rows)
    openings = compute_opening_states(segmented_df, segments, rules)
    return scan_segments(segmented_df, segments, rules, openings).drop(SEGMENT_COL)


def scan_segments(
    segmented_df: DataFrame,
    segments: Segments,
    rules: Mapping[str, Rule],
    openings: OpeningStates,
    backwards: bool = False,
) -> DataFrame:
    """Apply the rules per segment, from its opening state if given, otherwise the initial state."""
    schema = StructType.fromDDL(
        ", ".join(f"{n} {rule.result_type}" for n, rule in rules.items())
    )
    fields = list(to_arrow_schema(schema))

    def init_states(name: str, segment: int | None) -> defaultdict:
        state_key = name, segment
        return defaultdict(
            make_copy_factory(openings[state_key])
            if state_key in openings
            else rules[name].starter()
        )

    def apply_rules(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        states = {}
        for key_array, *inputs in batches:
            segment = inputs.pop()[0].as_py() if openings else None
            states = states or {name: init_states(name, segment) for name in rules}
            keys, columns = as_list(key_array), map(as_list, inputs)
            outputs = (
                rule.scan(states[name], keys, *islice(columns, len(rule.reads)))
                for name, rule in rules.items()
            )
            arrays = [
                pa.array(values, field.type) for values, field in zip(outputs, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Each result depends on the preceding rows. Marking the UDF nondeterministic stops Catalyst
    # from pushing a filter below it or eliminating the sort.
    udf = F.arrow_udf(apply_rules, schema).asNondeterministic()
    input_cols = [F.expr(expr) for rule in rules.values() for expr in rule.reads]
    if openings:
        input_cols.append(F.col(SEGMENT_COL))
    return (
        segments.distribute(segmented_df)
        .sortWithinPartitions(*segments.order, ascending=not backwards)
        .withColumn(
            "_results", udf(pack_columns(segments.keys or [SEGMENT_COL]), *input_cols)
        )
        .select(*segmented_df.columns, "_results.*")
    )
