"""Cart conversion model that predicts whether an item added to a cart is purchased within an hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, HOUR, floor_to
from eventlens.operators import logistic
from eventlens.operators.salting import salted_join
from eventlens.plans.shopping.journeys import label_cart_outcomes
from eventlens.storage.scratch import materialize, materialize_measured
from eventlens.storage.sinks import publish

# Pseudo-counts for smoothing toward the base rate. Rates vary far more across users than across items or categories.
_SMOOTHING = {"user_id": 4.0, "item_id": 30.0, "category_id": 100.0}
FEATURES = [f"{key}_lift" for key in _SMOOTHING]


def predict_cart_purchases(
    behavior_log: DataFrame, output: str, *, within: int = HOUR
) -> DataFrame:
    """Score the last day of cart events with a model trained on the preceding days.

    Carts whose conversion window overlaps the test day are excluded from training to avoid label leakage.
    Writes ``model``, ``predictions`` and ``quality`` under ``output`` and returns the predictions.
    """
    carts = label_cart_outcomes(behavior_log, within=within).withColumn(
        "day", floor_to("event_time", DAY)
    )
    carts, test_day = materialize_measured(carts, F.max("day"))
    carts = carts.withColumn("known", F.col("event_time") + within <= F.lit(test_day))
    train_count, purchase_count = carts.agg(
        F.count_if("known"), F.count_if(F.col("known") & F.col("bought"))
    ).first()
    base_rate = (purchase_count + 1) / (train_count + 2)

    examples = materialize(with_lift_features(carts, base_rate))
    model = logistic.train(
        examples.filter("known"), FEATURES, F.col("bought"), f"{output}/model"
    )
    scored = logistic.score(
        examples.filter(F.col("day") == F.lit(test_day)), FEATURES, model, "probability"
    )
    predictions = scored.select(
        F.col("seq").alias("cart_seq"), "user_id", "item_id", "bought", "probability"
    )
    predictions = publish(predictions, f"{output}/predictions")
    metrics = predictions.agg(
        F.count("*").alias("test_carts"),
        F.avg(_log_loss(F.col("probability"))).alias("log_loss"),
        F.avg(_log_loss(F.lit(base_rate))).alias("base_rate_log_loss"),
    )
    publish(metrics, f"{output}/quality")
    return predictions


def with_lift_features(carts: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode each cart's user, item and category as a log-odds lift over the base conversion rate.

    Each lift uses only training (``known``) carts from other days to avoid leaking a cart's own label.
    """
    exploded_keys = F.posexplode(
        F.array(*(F.col(key).cast("long") for key in _SMOOTHING))
    ).alias("kind", "subject")
    cart_entities = carts.select("*", exploded_keys)
    daily_counts = cart_entities.groupBy("kind", "subject", "day").agg(
        F.count_if("known").alias("carts"),
        F.count_if(F.col("known") & F.col("bought")).alias("buys"),
    )
    entity_window = Window.partitionBy("kind", "subject")
    other_day_carts, other_day_buys = (
        F.sum(name).over(entity_window) - F.col(name) for name in ("carts", "buys")
    )
    smoothing = F.get(F.lit(list(_SMOOTHING.values())), F.col("kind"))
    smoothed_rate = (other_day_buys + smoothing * base_rate) / (
        other_day_carts + smoothing
    )
    lifts = daily_counts.select(
        "kind",
        "subject",
        "day",
        (_log_odds(smoothed_rate) - _log_odds(F.lit(base_rate))).alias("lift"),
    )
    features = (
        F.coalesce(
            F.max(F.when(F.col("kind") == index, F.col("lift"))), F.lit(0.0)
        ).alias(name)
        for index, name in enumerate(FEATURES)
    )
    return (
        salted_join(cart_entities, lifts, ["kind", "subject", "day"])
        .groupBy(*carts.columns)
        .agg(*features)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _log_loss(probability: Column) -> Column:
    return -F.log(F.when(F.col("bought"), probability).otherwise(1 - probability))
