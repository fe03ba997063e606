"""Reports, approximate aggregations and models over the transaction history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.models import demand_forecast, fraud_scoring, item_clusters
from shelfwatch.operators.windows import TUMBLING
from shelfwatch.plans import rejection_reports, sketches, stock_reports
from shelfwatch.plans.backtests import timestamped_rejections
from shelfwatch.queries.workspace import Workspace, transactions
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.tables import read_table

HOLDOUT_START_DATE = date(2024, 3, 4)


def daily_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening, added, shipped, closing and minimum stock per item and day."""
    return stock_reports.daily_balances(transactions(spark, data_dir))


def daily_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total end-of-day inventory value, including items with no activity that day."""
    return stock_reports.daily_valuation(transactions(spark, data_dir))


def stock_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stock as of each shipping request and flag whether it would cover the request."""
    requests_df = read_table(spark, data_dir, "stock_requests")
    return stock_reports.stock_at_requests(requests_df, transactions(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's stockout periods and the demand rejected during them."""
    return stock_reports.stockouts(transactions(spark, data_dir))


def item_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's fill rate (share of demand shipped) and the value of rejected demand."""
    return stock_reports.fill_rates(transactions(spark, data_dir))


def rejection_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from each rejected shipment until stock could cover it, if it ever could."""
    return stock_reports.find_stock_recoveries(transactions(spark, data_dir))


def item_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an item's name and price with its validity range (SCD Type 2)."""
    return stock_reports.attribute_versions(transactions(spark, data_dir))


def retry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate transactions from retries changed each item's stock and rejections."""
    return stock_reports.retry_effects(transactions(spark, data_dir))


def top_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rejected items per day."""
    return rejection_reports.most_rejected(transactions(spark, data_dir))


def rejection_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an item's rejection count far exceeded its trailing-week baseline."""
    return rejection_reports.anomalous_days(transactions(spark, data_dir))


def coordinated_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of items whose rejection bursts repeatedly coincide, suggesting one actor."""
    rejections_df = timestamped_rejections(transactions(spark, data_dir))
    return rejection_reports.find_coordinated_groups(rejections_df, TUMBLING)


def approx_rejected_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct rejected items per hour, per day and overall from stored hourly sketches."""
    hourly_sketches_df = sketches.hourly_item_sketches(
        read_table(spark, data_dir, "rejected_feed")
    )
    stored_df = Workspace(spark, "sketches", folder).write(hourly_sketches_df, "hourly")
    return sketches.roll_up_item_sketches(stored_df)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of transaction arrival delay, to help choose a grace period."""
    return sketches.delay_quantiles(transactions(spark, data_dir))


def approx_shipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of approved and rejected shipment sizes per item."""
    return sketches.shipment_quantiles(transactions(spark, data_dir))


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: items that account for at least 0.5% of all shipping requests."""
    return sketches.hot_items(transactions(spark, data_dir))


def item_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into four segments by traffic, restocking and rejections."""
    return item_clusters.cluster_items(
        item_clusters.aggregate_item_behavior(transactions(spark, data_dir))
    )


def fraud_review_model(
    spark: SparkSession,
    data_dir: str,
    first_scored: date = HOLDOUT_START_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a model on labelled cases before ``first_scored``, then score the rest."""
    labelled_df = fraud_scoring.get_labelled_cases(
        read_table(spark, data_dir, "fraud_reviews")
    )
    features_df = materialize(
        fraud_scoring.with_features(labelled_df, transactions(spark, data_dir))
    )
    is_holdout = F.col("activity_date") >= first_scored
    model_path = f"{Workspace(spark, 'fraud-model', folder).output}/model"
    fraud_scoring.train(features_df.filter(~is_holdout), model_path)
    return fraud_scoring.score(features_df.filter(is_holdout), model_path)


def shipment_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast one week of shipping requests per item and join the actuals for comparison."""
    demand_df = demand_forecast.daily_demand(transactions(spark, data_dir))
    actuals_df = demand_df.filter(F.col("day") >= first_day)
    return (
        demand_forecast.forecast(demand_df, first_day)
        .join(actuals_df, ["item_id", "day"], "left")
        .selectExpr(
            "item_id",
            "day as forecast_date",
            "coalesce(requests, 0) as actual_requests",
            "forecast_requests",
        )
    )
