"""Click fraud model trained on manual reviews, to detect fraudulent users who stay under the daily limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import DAY, HOUR, floor_div
from eventlens.operators import logistic
from eventlens.storage.scratch import materialize, materialize_measured
from eventlens.storage.sinks import publish

FRAUD, GENUINE = "fraud", "genuine"
FEATURES = ["log_clicks", "log_ads", "log_places", "log_hours", "night_share"]


def build_click_features(ad_click_log: DataFrame) -> DataFrame:
    """Build per-user features: click volume, distinct ads, locations and hours, and the share of night-time clicks."""
    is_night = F.pmod("event_time", F.lit(DAY)) < 6 * HOUR
    return (
        ad_click_log.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("click_count"),
            F.log1p(F.count("*")).alias("log_clicks"),
            F.log1p(F.count_distinct("ad_id")).alias("log_ads"),
            F.log1p(F.count_distinct(F.xxhash64("province", "city"))).alias(
                "log_places"
            ),
            F.log1p(F.count_distinct(floor_div("event_time", HOUR))).alias("log_hours"),
            (F.count_if(is_night) / (F.count("*") + 1)).alias("night_share"),
        )
    )


def get_user_labels(clicker_reviews: DataFrame) -> DataFrame:
    """Label each user with their latest fraud or genuine verdict, breaking ties in favor of fraud.

    Labels from the last review day are held out as the test set.
    """
    latest_labels = (
        clicker_reviews.filter(
            all_not_null("review_time") & F.col("verdict").isin(FRAUD, GENUINE)
        )
        .groupBy("user_id")
        .agg(
            F.max_by(
                "verdict", F.struct("review_time", F.col("verdict") == FRAUD)
            ).alias("label"),
            F.max(floor_div("review_time", DAY)).alias("day"),
        )
    )
    latest_labels, last_day = materialize_measured(latest_labels, F.max("day"))
    split = F.when(F.col("day") == last_day, "test").otherwise("train")
    return latest_labels.select("user_id", "label", split.alias("data_split"))


def score_clickers(
    ad_click_log: DataFrame, clicker_reviews: DataFrame, output: str
) -> DataFrame:
    """Train a model, score every user in the click log and evaluate the model on the test set.

    Writes ``model``, ``scores`` and ``quality`` under ``output`` and returns the scores.
    """
    users = build_click_features(ad_click_log).join(
        get_user_labels(clicker_reviews), "user_id", "left"
    )
    users = materialize(users.fillna({"data_split": "unlabelled"}))
    train_df = users.filter(F.col("data_split") == "train")
    model = logistic.train(
        train_df, FEATURES, F.col("label") == FRAUD, f"{output}/model"
    )
    scored = logistic.score(users, FEATURES, model, "fraud_score")
    scores = publish(
        scored.select("user_id", "click_count", "label", "data_split", "fraud_score"),
        f"{output}/scores",
    )
    publish(evaluate_predictions(scores), f"{output}/quality")
    return scores


def apply_fraud_model(ad_click_log: DataFrame, *, model: str) -> DataFrame:
    """Score the users in a newer log with a saved ``model``. The log should cover as many days as the training log."""
    scored = logistic.score(
        build_click_features(ad_click_log), FEATURES, model, "fraud_score"
    )
    return scored.select("user_id", "click_count", "fraud_score")


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Return one row of test set metrics: user and fraud counts, mean squared error and ROC AUC.

    The ROC curve uses scores truncated to four decimal places, so at most 10,001 rows are sorted.
    """
    is_fraud = (F.col("label") == FRAUD).cast("long")
    score_bins = (
        scores.filter(F.col("data_split") == "test")
        .groupBy("data_split", F.floor("fraud_score", F.lit(4)).alias("step"))
        .agg(
            F.sum(is_fraud).alias("frauds"),
            F.sum(1 - is_fraud).alias("others"),
            F.sum((F.col("fraud_score") - is_fraud) ** 2).alias("squared_error"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("data_split").orderBy("step"))
        - F.col("others") / 2
    )
    positives = F.sum("frauds")
    negatives = F.sum("others")
    return score_bins.withColumn("outranked", negatives_below).agg(
        (positives + negatives).alias("test_users"),
        positives.alias("test_frauds"),
        F.try_divide(F.sum("squared_error"), positives + negatives).alias(
            "mean_squared_error"
        ),
        F.try_divide(
            F.sum(F.col("frauds") * F.col("outranked")),
            positives.cast("double") * negatives,
        ).alias("roc_area"),
    )
