"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from shelfwatch.plans import ledger, records
from shelfwatch.queries import alerts, reports
from shelfwatch.queries.ledger import inventory_snapshot
from shelfwatch.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> tuple[list[str], str]:
        """Return the operator names and full text of the physical plan."""
        df.explain("formatted")
        plan = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), plan

    return explain


def test_ledger_prunes_columns_and_pushes_down_filters(spark, data, plan_of):
    ledger_df = ledger.decide(read_table(spark, data.path, "stock_transactions"))
    operators, plan = plan_of(ledger_df.select("seq", "stock_after"))
    assert (
        "struct<seq:bigint,item_id:bigint,quantity:bigint,request_type:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(item_id)" in plan
    assert [
        operators.count(name) for name in ("Exchange", "Sort", "ArrowEvalPython")
    ] == [1, 1, 1]


def test_report_is_partially_aggregated_before_second_shuffle(spark, data, plan_of):
    operators, _ = plan_of(reports.daily_stock_balance(spark, data.path))
    steps = [name for name in operators if name in ("Exchange", "HashAggregate")]
    assert steps == ["Exchange", "HashAggregate", "Exchange", "HashAggregate"]


def test_record_is_parsed_once_for_multiple_field_references(spark, data, plan_of):
    log = read_table(spark, data.path, "transaction_log")
    decoded_df = records.decode_records(log, records.TRANSACTION_LAYOUT)
    operators, plan = plan_of(
        decoded_df.filter("status = 'ok' and quantity > 0 and price > 1")
    )
    # Only the price field is parsed a second time, and only when it uses unusual notation.
    assert (
        plan.count("from_json(") - plan.count("from_json(StructField(price,Decimal")
        == 1
    )
    assert not any("Python" in name or name == "Exchange" for name in operators)


@pytest.mark.parametrize("query", [alerts.late_rejections, reports.stock_at_request])
def test_ordered_queries_avoid_single_partition_and_cross_joins(
    spark, data, plan_of, query
):
    operators, plan = plan_of(query(spark, data.path))
    assert "SinglePartition" not in plan
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_pending_alerts_push_down_window_time_filter(spark, data, plan_of):
    _, plan = plan_of(alerts.pending_alerts(spark, data.path))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(window_time", plan)
    assert "max(" not in plan


def test_snapshot_excludes_item_name_from_shuffle_and_udf_inputs(spark, data, plan_of):
    _, plan = plan_of(inventory_snapshot(spark, data.path))
    plan_nodes = re.findall(
        r"^\(\d+\) (?:Exchange|ArrowEvalPython)\nInput .*", plan, re.MULTILINE
    )
    assert plan_nodes and not any("item_name" in node for node in plan_nodes)
