"""Fraud classification of shipment bursts, trained on investigators' labels.

A windowed count cannot distinguish three kinds of burst: a demand spike requests the item's usual
quantities, a stuck sender repeats one quantity, and fraud probes with varied quantities far above
the baseline. The features capture these differences. They exclude ledger decisions, which could
leak information from rows logged later.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import truncate, utc_date
from shelfwatch.plans.stock_reports import IS_POSITIVE_SHIPMENT

CASE_KEYS = ["item_id", "activity_date"]

# Classify each minute by its shipment count and the standard deviation of its log quantities.
_LOW_ACTIVITY_CONDITION = "shipments < 3"
_STUCK_BURST_CONDITION = "shipments >= 4 and spread <= 0.05"
_VARIED_BURST_CONDITION = "shipments >= 4 and spread > 0.05"

FEATURES = {
    "log_shipments": "ln(1 + shipments)",
    "log_peak": "ln(1 + peak_shipments)",
    "has_stuck_burst": "stuck_minutes > 0",
    "has_varied_burst": "burst_size is not null",
    "burst_size": "burst_size",
    "burst_over_usual": "least(greatest(burst_size - usual_size, 0), 3)",
    "burst_size_without_history": "if(usual_size is null, burst_size, 0)",
}


def get_labelled_cases(reviews: DataFrame) -> DataFrame:
    """Return one row per item and date under review, with its latest non-null label, if any."""
    latest_label = F.expr(
        "max_by(is_fraud, if(is_fraud is null, null, review_id)) as is_fraud"
    )
    return reviews.groupBy(*CASE_KEYS).agg(latest_label)


def with_features(cases: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the ``FEATURES``, computed from transactions logged up to the end of each case's date."""
    minute_stats = (
        transactions.filter(f"item_id is not null and {IS_POSITIVE_SHIPMENT}")
        .groupBy("item_id", truncate("logged_at", 60).alias("minute"))
        .agg(
            F.count("*").alias("shipments"),
            F.avg(F.ln("quantity")).alias("size"),
            F.stddev_pop(F.ln("quantity")).alias("spread"),
        )
    )
    daily_stats = minute_stats.groupBy(
        "item_id", utc_date("minute").alias("activity_date")
    ).agg(
        F.sum("shipments").alias("shipments"),
        F.max("shipments").alias("peak_shipments"),
        F.expr(f"count_if({_STUCK_BURST_CONDITION}) as stuck_minutes"),
        F.expr(f"max(if({_VARIED_BURST_CONDITION}, size, null)) as burst_size"),
        F.expr(f"count_if({_LOW_ACTIVITY_CONDITION}) as quiet_minutes"),
        F.expr(f"sum(if({_LOW_ACTIVITY_CONDITION}, size, null)) as quiet_sizes"),
    )
    item_window = Window.partitionBy("item_id").orderBy("activity_date")
    baseline = F.try_divide(
        F.sum("quiet_sizes").over(item_window), F.sum("quiet_minutes").over(item_window)
    )
    return cases.join(
        daily_stats.withColumn("usual_size", baseline), CASE_KEYS, "left"
    ).selectExpr(
        *cases.columns,
        *(f"coalesce(double({sql}), 0) as {name}" for name, sql in FEATURES.items()),
    )


def train(cases: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled cases and save it to a new directory.

    One all-zero example per class acts as a prior, which keeps the model well defined when labels
    are scarce or all belong to one class.
    """
    prior = cases.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) as label", *(f"0D as {name}" for name in FEATURES)
    )
    examples = cases.dropna(subset="is_fraud").selectExpr(
        "double(is_fraud) as label", *FEATURES
    )
    regression = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5)
    regression.fit(_with_feature_vector(examples.unionByName(prior))).save(model_path)


def score(cases: DataFrame, model_path: str) -> DataFrame:
    """Replace the feature columns with ``fraud_score``, a probability from the saved model.

    Scores are rounded so that floating-point summation order across tasks does not affect them.
    """
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(cases)
    )
    return scored.select(
        *cases.drop(*FEATURES).columns, probability.alias("fraud_score")
    )


def _with_feature_vector(cases: DataFrame) -> DataFrame:
    return cases.withColumn("features", array_to_vector(F.array(*FEATURES)))
