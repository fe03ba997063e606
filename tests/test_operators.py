"""Compare the generic operators with brute-force results when groups span many segments."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import openings, running
from shelfwatch.operators.asof import asof_join
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.first_reach import find_first_reach
from shelfwatch.operators.fold import fold
from shelfwatch.operators.numbering import number_rows
from shelfwatch.operators.overlap import find_shared_elements
from shelfwatch.operators.rules import StepRule
from shelfwatch.operators.segments import MAX_ROWS_CONF, SEGMENT_COL, plan_segments
from shelfwatch.operators.windows import WindowRule, find_bursts
from shelfwatch.plans import ledger
from shelfwatch.plans.pause_rule import ThrottleRule
from shelfwatch.plans.stock_rule import StockRule
from tests.support import one_by_one as slow
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    collect_sorted_tuples,
)
from tests.support.scenarios import timestamp_at

SCHEMA = "site string, item bigint, time timestamp, id bigint, value bigint"
KEYS, ORDER = ["site", "item"], ["time", "id"]


def generate_ordered_rows(count=120, seed=3):
    """Generate ordered rows with null keys and values, tied timestamps and key skew."""
    rng = random.Random(seed)
    return [
        {
            "site": rng.choice(["north", "north", "süd", None]),
            "item": rng.choice([2**53 + 1, 2**53 + 1, 2**53, None, rng.randint(0, 50)]),
            "time": timestamp_at(i // 3 * 0.000_7),
            "id": i - 60,
            "value": rng.choice([None, *range(-3, 9)]),
        }
        for i in range(count)
    ]


def create_shuffled_df(spark, rows):
    return create_df(spark, random.Random(0).sample(rows, len(rows)), SCHEMA)


def group_rows(rows, keys=KEYS):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.values()


@pytest.fixture
def skewed(spark):
    """Yield 60,000 transactions, a third of them for one item, with 2,000-row segments."""
    with settings(spark, {MAX_ROWS_CONF: "2000"}):
        yield spark.range(60_000).selectExpr(
            "id * id as seq",
            "if(id % 3 = 0, -1, id % 1000) as item_id",
            "if(pmod(hash(id), 5) = 0, 'ADD', 'SHIPPING') as request_type",
            "pmod(xxhash64(id), 9) + 1 as quantity",
            "'CREATED' as txn_state",
        )


def test_partition_sizes_are_bounded_under_skew(skewed):
    segments = ledger.plan_item_segments(skewed)
    partitioned_df = segments.distribute(segments.label(skewed))
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(segments.chains) == 1
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 3_500


def test_hot_key_within_per_core_share_is_isolated_without_splitting(spark):
    df = spark.range(6_000 * spark.sparkContext.defaultParallelism).selectExpr(
        "id", "greatest(id, 3500) as key"
    )
    with settings(spark, {MAX_ROWS_CONF: "2000"}):
        segments = plan_segments(df, ["key"], ["id"])
    assert segments.chains == [range(1)] and not segments.has_cuts
    result_df = running.with_running_aggregates(df, segments, number=running.tally())
    assert result_df.agg(F.max("number")).first()[0] == 3_501


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per Spark job that evaluates segments from speculative initial states."""
    calls, original = [], openings._attempt
    monkeypatch.setattr(
        openings, "_attempt", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_segmented_ledger_with_stockouts_converges_within_two_passes(skewed, passes):
    segmented_result = collect_sorted_tuples(
        ledger.decide(skewed), "seq", "stock_after"
    )
    assert len(passes) <= 2
    with settings(skewed.sparkSession, {MAX_ROWS_CONF: "100000"}):
        assert segmented_result == collect_sorted_tuples(
            ledger.decide(skewed), "seq", "stock_after"
        )


@pytest.mark.parametrize("pieces", [30, 120])
def test_hot_key_fold_stays_parallel_with_fixed_pack_size_and_steady_alerts(
    spark, passes, pieces
):
    df = spark.range(400 * pieces).selectExpr(
        "id",
        "if(pmod(hash(id), 9) = 0, 'ADD', 'SHIPPING') as request_type",
        "if(request_type = 'ADD', pmod(xxhash64(id), 150) + 1, 12) as quantity",
        "timestamp_seconds(id * 7 + pmod(hash(id), 11)) as logged_at",
    )
    with settings(spark, {MAX_ROWS_CONF: "400"}):
        segments = plan_segments(df, [], ["id"])
    folded_df = fold(df, segments, met=StockRule(), pause=ThrottleRule(600))
    assert len(segments.starts) >= pieces and len(passes) <= 3

    stock, notified_at = 0, None
    for row in collect_rows(folded_df.orderBy("id")):
        is_due = (
            notified_at is None
            or (row["logged_at"] - notified_at).total_seconds() >= 600
        )
        assert (row["met"], row["pause"]["muted_before"] is not None) == (stock, is_due)
        stock, _ = slow.step(stock, row)
        notified_at = row["logged_at"] if is_due else notified_at


def test_segmented_fold_matches_unsegmented_fold_with_nan_state(spark):
    rule = StepRule(
        ["if(id = 3, double('nan'), id)"], "double", 0.0, lambda acc, x: acc + x
    )
    df = spark.range(30)

    def collect_totals():
        folded_df = fold(df, plan_segments(df, [], ["id"]), total=rule)
        return collect_sorted_tuples(
            folded_df.selectExpr("id", "string(total)"), "id", "total"
        )

    unsegmented_totals = collect_totals()
    with settings(spark, {MAX_ROWS_CONF: "7"}):
        assert collect_totals() == unsegmented_totals and unsegmented_totals[-1] == (
            29,
            "NaN",
        )


@pytest.mark.parametrize("start", [[0], lambda: [0]])
def test_step_can_mutate_state_in_place(spark, small_segments, start):
    def add_in_place(acc, value):
        acc[0] += value or 0
        return acc

    rows = generate_ordered_rows(40)
    df = create_shuffled_df(spark, rows)
    for group in group_rows(rows, ["site"]):
        for row, total in zip(group, accumulate(row["value"] or 0 for row in group)):
            row["total"] = total
    rule = StepRule(["value"], "array<bigint>", start, add_in_place)
    folded_df = fold(df, plan_segments(df, ["site"], ORDER), total=rule)
    assert_rows_equal(folded_df.withColumn("total", F.col("total")[0]), rows)


def test_hot_binary_key_is_split_across_segments(spark):
    df = spark.range(2_000).selectExpr("id", "if(id % 10 = 0, X'00', X'FF00FE') as key")
    with settings(spark, {MAX_ROWS_CONF: "200"}):
        segments = plan_segments(df, ["key"], ["id"])
    segment_sizes_df = segments.label(df).groupBy(SEGMENT_COL).count()
    assert segment_sizes_df.agg(F.max("count")).first()[0] <= 250


@pytest.mark.parametrize("keys", [KEYS, []])
def test_fold_is_exact_when_state_depends_on_full_history(spark, small_segments, keys):
    rule = StepRule(
        ["value"], "bigint", 1, lambda state, value: (state * 31 + (value or 0)) % 9973
    )
    rows = generate_ordered_rows(60)
    df = create_shuffled_df(spark, rows)
    for group in group_rows(rows, keys):
        state = rule.initial
        for row in group:
            row["digest"] = state = rule.step(state, row["value"])
    segments = plan_segments(df, keys, ORDER)
    assert segments.has_cuts
    assert_rows_equal(fold(df, segments, digest=rule), rows)


def test_fold_reuses_segment_plan_for_subset_and_blocks_filter_pushdown(
    spark, small_segments
):
    rows = generate_ordered_rows()
    df = create_shuffled_df(spark, rows)
    subset = [row for row in rows if abs(row["id"]) > 40]
    for group in group_rows(subset):
        for row_number, row in enumerate(group, 1):
            row["number"] = row_number
    count_rule = StepRule(["id"], "bigint", 0, lambda count, _: count + 1)
    folded_df = fold(
        df.filter("abs(id) > 40"), plan_segments(df, KEYS, ORDER), number=count_rule
    )
    assert_rows_equal(
        folded_df.filter("id > 0").repartition(2),
        [row for row in subset if row["id"] > 0],
    )


@pytest.mark.parametrize("keys", [KEYS, []])
def test_running_aggregates(spark, small_segments, keys):
    rows = generate_ordered_rows()
    df = create_shuffled_df(spark, rows)
    for group in group_rows(rows, keys):
        padded_ids = [None, *({"id": row["id"]} for row in group), None]
        for i, row in enumerate(group):
            prior_values = [
                other["value"] for other in group[:i] if other["value"] is not None
            ]
            window_values = prior_values + [row["value"]] * (row["value"] is not None)
            row["peak"], row["number"] = max(prior_values, default=None), i + 1
            row["sum"], row["last"] = (
                (sum(window_values), window_values[-1])
                if window_values
                else (None, None)
            )
            row["previous"], row["next"] = padded_ids[i], padded_ids[i + 2]
    result_df = running.with_running_aggregates(
        df,
        plan_segments(df, keys, ORDER),
        peak=running.highest("value", inclusive=False),
        number=running.tally(),
        sum=running.total("value"),
        last=running.latest("value"),
        previous=running.previous_row("id"),
        next=running.next_row("id"),
    )
    assert_rows_equal(result_df, rows)


def test_rows_are_numbered_across_segments(spark, small_segments):
    numbered_df, count = number_rows(
        create_shuffled_df(spark, generate_ordered_rows()), ORDER, "number", first=-60
    )
    assert count == 120
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (i, i) for i in range(-60, 60)
    ]


def test_asof_join(spark, small_segments):
    left_rows = generate_ordered_rows(seed=1)
    right_rows = generate_ordered_rows(seed=2)
    for left_row in left_rows:
        matches = [
            {column: right_row[column] for column in ("site", "time", "id", "value")}
            for right_row in right_rows
            if right_row["item"] is not None
            and right_row["item"] == left_row["item"]
            and right_row["time"] <= left_row["time"]
        ]
        left_row["match"] = matches[-1] if matches else None
    input_dfs = create_shuffled_df(spark, left_rows), create_shuffled_df(
        spark, right_rows
    )
    assert_rows_equal(asof_join(*input_dfs, ["item"], ORDER, ORDER), left_rows)


def test_find_first_reach(spark, small_segments):
    rows = generate_ordered_rows()
    df = create_shuffled_df(spark, rows).withColumn(
        "target", F.expr("nullif(pmod(id, 11), 0)")
    )
    for group in group_rows(rows, ["site"]):
        for i, row in enumerate(group):
            row["target"] = row["id"] % 11
            matches = (r for r in group[i + 1 :] if (r["value"] or 0) >= row["target"])
            row["reached"] = next(({"id": match["id"]} for match in matches), None)
    result_df = find_first_reach(
        df, plan_segments(df, ["site"], ["id"]), "value", "target", ["id"]
    )
    assert_rows_equal(result_df, [row for row in rows if row["target"]])


def test_pre_epoch_windows_with_size_not_divisible_by_hop(spark):
    rng = random.Random(4)
    seconds = [rng.randint(-900, 900) for _ in range(600)]
    counts = Counter(
        w for s in seconds for w in range(-310, 310) if 3 * w <= s < 3 * w + 10
    )
    df = create_df(spark, [{"second": second} for second in seconds], "second bigint")
    events_df = df.selectExpr("1 as item", "timestamp_seconds(second) as time")
    bursts_df = find_bursts(
        events_df, ["item"], "time", WindowRule(size=10, hop=3, threshold=4)
    )
    assert dict(collect_sorted_tuples(bursts_df, "window", "row_count")) == {
        window: count for window, count in counts.items() if count >= 4
    }


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((9, leaf) for leaf in range(-3, 9)), (500, 500)]
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    expected = dict.fromkeys(chain, 100) | dict.fromkeys(range(-3, 10), -3) | {500: 500}
    assert (
        dict(
            collect_sorted_tuples(
                connected_components(edges_df, "a", "b"), "node", "component"
            )
        )
        == expected
    )


def find_overlaps(spark, sets, min_overlaps):
    """Return the shared elements of each candidate pair, bucketing elements into parts of ten."""
    rows = [
        {
            "set_id": set_id,
            "element": element,
            "set_size": len(elements),
            "min_overlap": min_overlaps[set_id],
        }
        for set_id, elements in sets.items()
        for element in elements
    ]
    schema = "set_id bigint, element bigint, set_size bigint, min_overlap bigint"
    df = create_df(spark, rows, schema).withColumn(
        "part", F.expr("floor(element / 10)")
    )
    overlaps = defaultdict(set)
    for row in collect_rows(find_shared_elements(df)):
        overlaps[row["left_id"], row["right_id"]].add(row["element"])
    return overlaps


def test_finds_all_overlapping_sets_and_prunes_pairs_sharing_one_frequent_element(
    spark,
):
    rng = random.Random(6)
    sets = {i: {1, 2, 3, *rng.sample(range(80), rng.randint(1, 40))} for i in range(60)}
    sets |= {i: {-1, i} for i in range(100, 160)}
    min_overlaps = {
        set_id: max(len(elements) // 4, 2) for set_id, elements in sets.items()
    }
    overlaps = find_overlaps(spark, sets, min_overlaps)
    assert max(right for _, right in overlaps) < 100
    for left, right in combinations(sets, 2):
        common = sets[left] & sets[right]
        if (
            len(common) >= max(min_overlaps[left], min_overlaps[right])
            and max(common) // 10 > min(common) // 10
        ):
            assert overlaps[left, right] == common


@pytest.mark.parametrize("overlap", [2, 5])
def test_part_shared_by_all_sets_produces_no_false_positive_pairs(spark, overlap):
    sets = {i: {*range(overlap), 100 + i // 2} for i in range(2_000)}
    overlaps = find_overlaps(spark, sets, dict.fromkeys(sets, overlap))
    assert set(overlaps) == {(i, i + 1) for i in range(0, 2_000, 2)}
