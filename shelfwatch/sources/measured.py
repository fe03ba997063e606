"""Write a table and collect metrics in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_with_metrics(
    df: DataFrame,
    path: str,
    metric_exprs: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> dict:
    """Write a new Parquet table and return the values of the SQL aggregates in ``metric_exprs``.

    Metrics are observed in the final stage of the write, where Spark counts a retried task once.
    """
    observation = Observation()
    if metric_exprs:
        df = df.observe(
            observation,
            *(F.expr(sql).alias(name) for name, sql in metric_exprs.items())
        )
    df.write.parquet(path, partitionBy=list(partition_by))
    return observation.get if metric_exprs else {}
