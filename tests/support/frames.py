"""Helpers for reading and comparing rows. All timestamps are naive datetimes in UTC."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_plain_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return {
            name: to_plain_value(field_value) for name, field_value in value.items()
        }
    return value


def _arrow_to_rows(table: pa.Table) -> list[dict]:
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [to_plain_value(row) for row in _arrow_to_rows(df.toArrow())]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def create_df(spark, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dicts and a DDL schema, filling missing fields with null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def _round_if_float(value):
    if isinstance(value, dict):
        return tuple(
            (name, _round_if_float(field_value)) for name, field_value in value.items()
        )
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_rows_equal(df: DataFrame, expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets on ``df``'s columns. Missing fields count as null."""
    actual_counts, expected_counts = (
        Counter(
            tuple(_round_if_float(row.get(name)) for name in df.columns) for row in rows
        )
        for rows in (collect_rows(df), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{df.columns}: {len(extra)} unexpected, like {extra[:3]}; "
        f"{len(missing)} missing, like {missing[:3]}"
    )


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class DataSet:
    """A directory of Parquet tables, read without Spark."""

    def __init__(self, path: str):
        self.path = path

    def rows(self, table: str) -> list[dict]:
        return _arrow_to_rows(pq.read_table(f"{self.path}/{table}.parquet"))

    def sql(self, statement: str) -> tuple[list[str], list[dict]]:
        with duckdb.connect() as conn:
            for file in Path(self.path).glob("*.parquet"):
                conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
            result = conn.sql(statement)
            columns = result.columns
            return columns, [
                to_plain_value(dict(zip(columns, row))) for row in result.fetchall()
            ]
