"""Rejection reports: top items, daily anomalies and groups with co-occurring bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import DAY, floor_div, utc_date
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.operators.overlap import find_shared_elements
from shelfwatch.operators.windows import WindowRule, find_bursts
from shelfwatch.plans import ledger
from shelfwatch.plans.stock_reports import dated_ledger
from shelfwatch.sources.scratch import materialize


def daily_rejections(transactions: DataFrame) -> DataFrame:
    """Aggregate ``rejected_count`` and ``rejected_units`` by item and UTC log date."""
    return (
        ledger.rejections(dated_ledger(transactions))
        .groupBy("item_id", "log_date")
        .agg(
            F.count("*").alias("rejected_count"),
            F.expr("coalesce(sum(quantity), 0) as rejected_units"),
        )
    )


def most_rejected(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` items by rejection count, with their share of the daily total.

    Spark applies the rank limit in every task before the shuffle, so a full day's rows are never
    shuffled to one partition.
    """
    daily_counts = materialize(daily_rejections(transactions))
    rank_window = Window.partitionBy("log_date").orderBy(
        F.desc("rejected_count"), "item_id"
    )
    ranked = daily_counts.withColumn("item_rank", F.row_number().over(rank_window))
    top_items = ranked.filter(F.col("item_rank") <= top_n)
    daily_totals = daily_counts.groupBy("log_date").agg(
        F.sum("rejected_count").alias("day_count")
    )
    return top_items.join(daily_totals, "log_date").selectExpr(
        "log_date",
        "item_rank",
        "item_id",
        "rejected_count",
        "rejected_units",
        "rejected_count / day_count as day_share",
    )


def anomalous_days(
    transactions: DataFrame,
    baseline_days: int = 7,
    z_threshold: int = 3,
    min_count: int = 10,
) -> DataFrame:
    """Find days when an item's rejection count has a rolling z-score above ``z_threshold``.

    Days without rejections count as 0. The comparison uses squared integers, so rounding error
    never flags a count that is exactly at the threshold.
    """
    baseline_window = Window.partitionBy("item_id").orderBy(F.unix_date("log_date"))
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    count = F.col("rejected_count").cast("decimal(19,0)")
    baseline_sum = F.col("sums")
    sum_of_squares = F.col("squares")
    excess = count * baseline_days - baseline_sum
    scaled_var = sum_of_squares * baseline_days - baseline_sum * baseline_sum
    first_date = transactions.agg(utc_date(F.min("logged_at"))).scalar()
    return (
        daily_rejections(transactions)
        .withColumns(
            {
                "sums": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
                "squares": F.coalesce(
                    F.sum(count * count).over(baseline_window), F.lit(0)
                ),
            }
        )
        .filter(F.datediff("log_date", first_date) >= baseline_days)
        .filter(
            (count >= min_count)
            & (excess > 0)
            & (excess * excess > scaled_var * z_threshold**2)
        )
        .select(
            "item_id",
            "log_date",
            "rejected_count",
            (baseline_sum.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_var) / baseline_days).alias("baseline_stddev"),
        )
    )


def find_coordinated_groups(
    rejected: DataFrame, rule: WindowRule, overlap_divisor: int = 10
) -> DataFrame:
    """Group items whose rejection bursts repeatedly occur in the same windows.

    Two items are linked when their shared burst windows span two or more dates and make up at
    least ``1 / overlap_divisor`` of each item's bursts. Groups are the connected components of
    this graph. Items with identical burst profiles are collapsed into one cohort, so comparing
    any number of them costs no more than comparing a single item.
    """
    bursts = materialize(
        find_bursts(rejected, ["item_id"], "txn_time", rule).drop("row_count")
    )
    tagged_bursts = _with_shared_window(bursts)
    profiles = materialize(_burst_profiles(tagged_bursts, rule, overlap_divisor))
    cohort_key = ["fingerprint", "set_size", "min_overlap"]
    cohorts = profiles.groupBy(*cohort_key).agg(
        F.min("item_id").alias("set_id"), F.count("*").alias("members")
    )
    edges = materialize(_cohort_links(cohorts, tagged_bursts, rule))

    # A cohort's items are linked to each other, and to every item of each linked cohort.
    cohort_sizes = cohorts.selectExpr("set_id as other_id", "members")
    adjacency = edges.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id) as (set_id, other_id)"
    ).unionByName(cohorts.selectExpr("set_id", "set_id as other_id"))
    components = connected_components(edges, "left_id", "right_id")
    linked_cohorts = materialize(
        adjacency.join(cohort_sizes, "other_id")
        .groupBy("set_id")
        .agg((F.sum("members") - 1).alias("link_count"))
        .filter("link_count > 0")
        .join(cohorts, "set_id")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("group_id", F.coalesce("component", "set_id"))
    )
    group_sizes = linked_cohorts.groupBy("group_id").agg(
        F.sum("members").alias("group_size")
    )
    return profiles.join(
        lookup_join(linked_cohorts, group_sizes, ["group_id"]), cohort_key
    ).select("item_id", "group_id", "group_size", "link_count")


def _with_shared_window(bursts: DataFrame) -> DataFrame:
    """Add ``element``: the burst's window if another item also has a burst in it, else null."""
    shared = bursts.groupBy("window").count().filter("count > 1")
    return lookup_join(
        bursts, shared.selectExpr("window", "window as element"), ["window"], "left"
    )


def _window_epoch_day(rule: WindowRule) -> Column:
    return floor_div(F.col("element") * rule.hop, DAY)


def _spans_multiple_dates(rule: WindowRule) -> Column:
    return (F.min(_window_epoch_day(rule)) < F.max(_window_epoch_day(rule))).alias(
        "spans_dates"
    )


def _burst_profiles(
    tagged_bursts: DataFrame, rule: WindowRule, overlap_divisor: int
) -> DataFrame:
    """Return the candidate items for linking, each with a 128-bit digest of its shared windows."""
    digests = (
        F.expr(f"bit_xor(xxhash64({seed}, element)) filter (where element is not null)")
        for seed in (1, 2)
    )
    return (
        tagged_bursts.groupBy("item_id")
        .agg(
            F.array(*digests).alias("fingerprint"),
            F.count("element").alias("set_size"),
            F.greatest(F.ceil(F.count("*") / overlap_divisor), F.lit(2)).alias(
                "min_overlap"
            ),
            _spans_multiple_dates(rule),
        )
        .filter("spans_dates and set_size >= min_overlap")
    )


def _cohort_links(
    cohorts: DataFrame, tagged_bursts: DataFrame, rule: WindowRule
) -> DataFrame:
    """Find linked cohort pairs by comparing the windows of one representative item per cohort."""
    windows = tagged_bursts.selectExpr("item_id as set_id", "element").dropna()
    windows = windows.withColumn("part", _window_epoch_day(rule))
    cohort_windows = cohorts.select("set_id", "set_size", "min_overlap").join(
        windows, "set_id"
    )
    return (
        find_shared_elements(materialize(cohort_windows))
        .groupBy("left_id", "right_id", "min_overlap")
        .agg(F.count("*").alias("overlap"), _spans_multiple_dates(rule))
        .filter("spans_dates and overlap >= min_overlap")
        .select("left_id", "right_id")
    )
