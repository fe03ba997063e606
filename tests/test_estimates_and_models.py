"""Test sketch error bounds and model performance on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_date
from shelfwatch.queries import reports
from shelfwatch.queries.reports import HOLDOUT_START_DATE
from shelfwatch.sources.tables import read_table
from tests.support import one_by_one as slow
from tests.support.frames import (
    assert_rows_equal,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.data("awkward", "sf0.1")


def replay_transactions(data):
    transactions = sorted(data.rows("stock_transactions"), key=lambda row: row["seq"])
    return slow.replay(transactions, "item_id")


def assert_quantile(estimate, sorted_values, quantile, rank_error):
    count = len(sorted_values)
    ranks = (
        math.floor((quantile - rank_error) * count),
        math.ceil((quantile + rank_error) * count) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in ranks)
    assert low <= estimate <= high


def test_distinct_rejected_items(spark, data):
    keys_by_period = defaultdict(dict)
    keyed_records = [
        r for r in data.rows("rejected_feed") if len(r["record_key"] or b"") == 8
    ]
    min_logged_at = min((record["logged_at"] for record in keyed_records), default=None)
    hour_truncation = {"minute": 0, "second": 0, "microsecond": 0}
    for record in keyed_records:
        hour = record["logged_at"].replace(**hour_truncation)
        period_starts = (
            hour,
            hour.replace(hour=0),
            min_logged_at.replace(hour=0, **hour_truncation),
        )
        for period in zip(("hour", "day", "all"), period_starts):
            keys_by_period[period][record["log_offset"]] = record["record_key"]
    result = collect_rows(reports.approx_rejected_items(spark, data.path))
    assert sorted((row["grain"], row["period_start"]) for row in result) == sorted(
        keys_by_period
    )
    for row in result:
        keys = keys_by_period[row["grain"], row["period_start"]].values()
        assert row["record_count"] == len(keys)
        assert row["approx_items"] == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_delay_quantiles(spark, data):
    delays_by_date = defaultdict(list)
    for row in data.rows("stock_transactions"):
        if row["txn_time"]:
            delay = row["logged_at"] - row["txn_time"]
            delays_by_date[row["logged_at"].date()].append(delay.total_seconds())
    result = collect_rows(reports.approx_delay_quantiles(spark, data.path))
    assert sorted(row["log_date"] for row in result) == sorted(delays_by_date)
    for row in result:
        delays = sorted(delays_by_date[row["log_date"]])
        assert (row["row_count"], row["max_delay"]) == (len(delays), delays[-1])
        for column, quantile in (
            ("p50", 0.5),
            ("p90", 0.9),
            ("p99", 0.99),
            ("p999", 0.999),
        ):
            assert_quantile(row[column], delays, quantile, 0.0005)


def test_shipment_quantiles(spark, data):
    quantities_by_key = defaultdict(list)
    for row in replay_transactions(data):
        if row["request_type"] == "SHIPPING" and row["quantity"] > 0:
            quantities_by_key[row["item_id"], row["txn_state"]].append(row["quantity"])
    result = collect_rows(reports.approx_shipment_quantiles(spark, data.path))
    assert sorted((row["item_id"], row["txn_state"]) for row in result) == sorted(
        quantities_by_key
    )
    for row in result:
        quantities = sorted(quantities_by_key[row["item_id"], row["txn_state"]])
        assert row["shipment_count"] == len(quantities)
        assert_quantile(row["p50"], quantities, 0.5, 0.01)
        assert_quantile(row["p95"], quantities, 0.95, 0.01)


def get_shipping_requests(data):
    rows = data.rows("stock_transactions")
    return [
        r for r in rows if r["request_type"] == "SHIPPING" and r["item_id"] is not None
    ]


@pytest.mark.data("awkward", "sf0.1", "empty")
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_hot_items(spark, data, adaptive):
    counts = Counter(row["item_id"] for row in get_shipping_requests(data))
    total = counts.total()
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        result = collect_rows(reports.approx_hot_items(spark, data.path))
    heavy_hitters = {item for item, count in counts.items() if count >= 0.005 * total}
    assert heavy_hitters <= {row["item_id"] for row in result}
    for row in result:
        assert row["total_shipments"] == total
        assert counts[row["item_id"]] >= 0.004 * total
        assert abs(row["approx_shipments"] - counts[row["item_id"]]) <= 0.001 * total


def test_item_clusters(spark, data):
    rows_by_item = defaultdict(list)
    for row in replay_transactions(data):
        rows_by_item[row["item_id"]].append(row)
    expected = [
        {
            "item_id": item,
            "txn_count": len(rows),
            "add_share": sum(row["request_type"] == "ADD" for row in rows) / len(rows),
            "rejected_share": sum(row["txn_state"] == "REJECTED" for row in rows)
            / len(rows),
        }
        for item, rows in rows_by_item.items()
    ]
    result_df = reports.item_behavior_clusters(spark, data.path)
    assert_rows_equal(result_df.drop("cluster_id"), expected)

    result_pdf = result_df.toPandas()
    clusters_per_point = result_pdf.groupby(
        ["txn_count", "add_share", "rejected_share"]
    ).cluster_id.nunique()
    assert set(result_pdf.cluster_id) <= {0, 1, 2, 3}
    assert (clusters_per_point == 1).all()
    if len(clusters_per_point) >= 100:
        features = np.c_[
            np.log(result_pdf.txn_count),
            result_pdf.add_share,
            result_pdf.rejected_share,
        ]
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = result_pdf.cluster_id.to_numpy()
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert len(set(labels)) == 4
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (
            squared_distances[np.arange(len(labels)), labels].sum()
            <= (features**2).sum() / 2
        )


def test_fraud_scores(spark, data):
    latest_reviews = {}
    for review in sorted(data.rows("fraud_reviews"), key=lambda row: row["review_id"]):
        key = review["item_id"], review["activity_date"]
        if review["is_fraud"] is not None or key not in latest_reviews:
            latest_reviews[key] = review
    result_df = reports.fraud_review_model(spark, data.path)
    holdout = [
        row
        for row in latest_reviews.values()
        if row["activity_date"] >= HOLDOUT_START_DATE
    ]
    assert_rows_equal(result_df.drop("fraud_score"), holdout)

    result_pdf = pd.DataFrame(collect_rows(result_df), columns=result_df.columns)
    assert result_pdf.fraud_score.between(0, 1).all()
    fraud_scores, non_fraud_scores = (
        result_pdf.fraud_score[result_pdf.is_fraud == v].to_numpy()
        for v in (True, False)
    )
    if min(len(fraud_scores), len(non_fraud_scores)) >= 100:
        roc_auc = (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2
        assert roc_auc >= 0.88


def test_demand_forecast(spark, data):
    demand = Counter(
        (row["item_id"], row["logged_at"].date()) for row in get_shipping_requests(data)
    )
    training_items = {item for item, day in demand if day < HOLDOUT_START_DATE}
    forecast_dates = [HOLDOUT_START_DATE + timedelta(days) for days in range(7)]
    expected = [
        {"item_id": item, "forecast_date": day, "actual_requests": demand[item, day]}
        for item in training_items
        for day in forecast_dates
    ]
    result_df = reports.shipment_demand_forecast(spark, data.path)
    assert_rows_equal(result_df.drop("forecast_requests"), expected)

    rows = collect_rows(result_df)
    assert all(0 <= row["forecast_requests"] < math.inf for row in rows)
    if len(training_items) >= 500:
        actual = [row["actual_requests"] for row in rows]
        seasonal_baseline = [
            demand[row["item_id"], row["forecast_date"] - timedelta(7)] for row in rows
        ]
        forecast_error = math.dist(actual, [row["forecast_requests"] for row in rows])
        assert forecast_error <= 0.95 * math.dist(actual, seasonal_baseline)


@pytest.mark.data("awkward")
def test_models_have_no_data_leakage(spark, data, tmp_path):
    """Dropping future transactions and flipping holdout labels must not change predictions."""
    transactions_df = read_table(spark, data.path, "stock_transactions")
    transactions_df.where(utc_date("logged_at") <= HOLDOUT_START_DATE).write.parquet(
        f"{tmp_path}/stock_transactions.parquet"
    )
    flipped_label = F.col("is_fraud") != (F.col("activity_date") >= HOLDOUT_START_DATE)
    reviews_df = read_table(spark, data.path, "fraud_reviews").withColumn(
        "is_fraud", flipped_label
    )
    reviews_df.write.parquet(f"{tmp_path}/fraud_reviews.parquet")

    def collect_predictions(data_dir):
        scores_df = reports.fraud_review_model(spark, data_dir)
        first_day_df = scores_df.where(F.col("activity_date") == HOLDOUT_START_DATE)
        forecasts_df = reports.shipment_demand_forecast(spark, data_dir)
        return (
            collect_sorted_tuples(first_day_df, "item_id", "fraud_score"),
            collect_sorted_tuples(
                forecasts_df, "item_id", "forecast_date", "forecast_requests"
            ),
        )

    assert collect_predictions(str(tmp_path)) == collect_predictions(data.path)
